-- Exact ride-time statistics per route.
SELECT start_station, end_station,
       count(*) AS trips,
       min(duration) AS min_seconds,
       list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_seconds,
       list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] AS p90_seconds,
       max(duration) AS max_seconds,
       avg(duration) AS mean_seconds
FROM trip_data_new
WHERE start_station IS NOT NULL AND end_station IS NOT NULL AND duration > 0
GROUP BY start_station, end_station
