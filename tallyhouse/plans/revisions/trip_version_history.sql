-- Every version of each trip's tracked values, with its validity.
WITH events AS (
    SELECT DISTINCT * FROM trip_revisions
    UNION ALL BY NAME
    (SELECT *, false AS is_delete
     FROM trip_data_new
     WHERE trip_id IS NOT NULL
     QUALIFY row_number() OVER (
         PARTITION BY trip_id ORDER BY start_date DESC, duration DESC, start_station DESC
     ) = 1)
),
turns AS (
    FROM events
    WINDOW trip AS (PARTITION BY trip_id ORDER BY revision_id NULLS FIRST)
    QUALIFY is_delete <> lag(is_delete, 1, true) OVER trip
         OR NOT is_delete AND (start_date IS DISTINCT FROM lag(start_date) OVER trip
                               OR duration IS DISTINCT FROM lag(duration) OVER trip
                               OR start_station IS DISTINCT FROM lag(start_station) OVER trip)
)
SELECT trip_id,
       (count(*) FILTER (NOT is_delete) OVER trip)::INTEGER AS version_no,
       start_date, duration, start_station,
       changed_at AS valid_from,
       lead(changed_at) OVER trip AS valid_to,
       CASE WHEN valid_to IS NULL THEN '1' ELSE '0' END AS flag
FROM turns
WINDOW trip AS (PARTITION BY trip_id ORDER BY revision_id NULLS FIRST)
QUALIFY NOT is_delete
