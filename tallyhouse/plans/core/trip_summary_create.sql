-- Trips per directed station pair.
SELECT start_station, end_station, count(*) AS trips
FROM trip_data
GROUP BY start_station, end_station
ORDER BY trips DESC, start_station NULLS FIRST, end_station NULLS FIRST
