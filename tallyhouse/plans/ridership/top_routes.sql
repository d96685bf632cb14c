-- The 100 busiest routes of the newer snapshot, with their place in the base snapshot.
WITH ranked AS (
    SELECT side, start_station, end_station, count(*) AS trips,
           row_number() OVER (
               PARTITION BY side ORDER BY count(*) DESC, start_station, end_station
           ) AS place
    FROM (SELECT *, 0 AS side FROM trip_data UNION ALL SELECT *, 1 FROM trip_data_new)
    WHERE start_station IS NOT NULL AND end_station IS NOT NULL
    GROUP BY side, start_station, end_station
)
SELECT n.place::INTEGER AS place, start_station, end_station, n.trips,
       o.place AS old_place, coalesce(o.trips, 0) AS old_trips
FROM (FROM ranked WHERE side = 1 AND place <= 100) n
LEFT JOIN (FROM ranked WHERE side = 0) o USING (start_station, end_station)
