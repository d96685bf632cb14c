-- The changed trips among the 25 lowest rows of each snapshot.
WITH o AS (FROM trip_data ORDER BY trip_id, start_date, duration, start_station LIMIT 25),
     n AS (FROM trip_data_new ORDER BY trip_id, start_date, duration, start_station LIMIT 25)
SELECT o.trip_id, n.start_date AS start_date_new, n.duration AS duration_new,
       n.start_station AS start_station_new
FROM o
JOIN n ON o.trip_id = n.trip_id
WHERE o.start_date IS DISTINCT FROM n.start_date
   OR o.duration IS DISTINCT FROM n.duration
   OR o.start_station IS DISTINCT FROM n.start_station
