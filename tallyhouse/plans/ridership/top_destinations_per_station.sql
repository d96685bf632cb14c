-- Each start station's three most frequent destinations.
SELECT start_station,
       (row_number() OVER (
           PARTITION BY start_station ORDER BY count(*) DESC, end_station
       ))::INTEGER AS place,
       end_station,
       count(*) AS trips,
       count(*) / sum(count(*)) OVER (PARTITION BY start_station) AS share
FROM trip_data_new
WHERE start_station IS NOT NULL AND end_station IS NOT NULL
GROUP BY start_station, end_station
QUALIFY place <= 3
