-- The history rows of the two snapshots, without the fingerprints, which SQL cannot restate.
SELECT o.trip_id, n.start_date AS start_date_new, n.duration AS duration_new,
       n.start_station AS start_station_new, '2024-08-01' AS record_date, '1' AS flag
FROM trip_data o
JOIN trip_data_new n ON o.trip_id = n.trip_id
WHERE o.start_date IS DISTINCT FROM n.start_date
   OR o.duration IS DISTINCT FROM n.duration
   OR o.start_station IS DISTINCT FROM n.start_station
