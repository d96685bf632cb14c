-- Vanished and appeared ids that share a start time, start station and bike.
WITH vanished AS (FROM trip_data ANTI JOIN trip_data_new USING (trip_id)),
appeared AS (FROM trip_data_new ANTI JOIN trip_data USING (trip_id)),
pairs AS (
    SELECT DISTINCT v.trip_id AS old_trip_id, a.trip_id AS new_trip_id
    FROM vanished v
    JOIN appeared a USING (start_date, start_station, bike_id)
    WHERE v.trip_id IS NOT NULL AND a.trip_id IS NOT NULL
)
SELECT old_trip_id, new_trip_id,
       count(*) OVER (PARTITION BY old_trip_id) = 1
       AND count(*) OVER (PARTITION BY new_trip_id) = 1 AS is_unambiguous
FROM pairs
