-- The routes with more than 0.2% of the trips. The job's second pass makes its counts exact.
SELECT start_station, end_station, count(*) AS estimated_trips
FROM trip_data_new
WHERE start_station IS NOT NULL AND end_station IS NOT NULL
GROUP BY start_station, end_station
QUALIFY count(*) * 500 > sum(count(*)) OVER ()
