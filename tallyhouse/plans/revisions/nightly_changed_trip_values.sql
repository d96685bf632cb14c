-- The history rows of all loads, without the fingerprints, which SQL cannot restate.
WITH nightly AS (
    FROM trip_revisions
    QUALIFY row_number() OVER (PARTITION BY trip_id, load_date ORDER BY revision_id DESC) = 1
),
winning AS (
    FROM nightly
    QUALIFY revision_id = max(revision_id) OVER (PARTITION BY trip_id ORDER BY load_date)
),
states AS (
    SELECT *, false AS is_delete, 0 AS step FROM trip_data_new
    UNION ALL BY NAME
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY load_date) AS step FROM winning
),
present AS (FROM states WHERE NOT is_delete)
SELECT n.trip_id, n.start_date AS start_date_new, n.duration AS duration_new,
       n.start_station AS start_station_new, n.load_date::VARCHAR AS record_date, '1' AS flag
FROM present o
JOIN present n ON o.trip_id = n.trip_id AND o.step + 1 = n.step
WHERE o.start_date IS DISTINCT FROM n.start_date
   OR o.duration IS DISTINCT FROM n.duration
   OR o.start_station IS DISTINCT FROM n.start_station
