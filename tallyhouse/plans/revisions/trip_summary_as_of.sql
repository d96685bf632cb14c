-- Trips per station pair as known after the load of 2024-08-05, and as they were at its start.
WITH known AS (
    FROM trip_revisions
    WHERE load_date <= DATE '2024-08-05'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision_id DESC) = 1
),
actual AS (
    FROM trip_revisions
    WHERE changed_at < TIMESTAMP '2024-08-05 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision_id DESC) = 1
),
states (start_station, end_station, is_known) AS (
    SELECT start_station, end_station, true FROM trip_data_new ANTI JOIN known USING (trip_id)
    UNION ALL
    SELECT start_station, end_station, true FROM known WHERE NOT is_delete
    UNION ALL
    SELECT start_station, end_station, false FROM trip_data_new ANTI JOIN actual USING (trip_id)
    UNION ALL
    SELECT start_station, end_station, false FROM actual WHERE NOT is_delete
)
SELECT start_station, end_station,
       count(*) FILTER (is_known) AS trips_known,
       count(*) FILTER (NOT is_known) AS trips_actual
FROM states
GROUP BY start_station, end_station
