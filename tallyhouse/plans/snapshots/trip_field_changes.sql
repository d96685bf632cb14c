-- The changed fields of the trips that have one distinct row in each snapshot.
WITH o AS (
    FROM (SELECT DISTINCT * FROM trip_data) QUALIFY count(*) OVER (PARTITION BY trip_id) = 1
),
n AS (
    FROM (SELECT DISTINCT * FROM trip_data_new) QUALIFY count(*) OVER (PARTITION BY trip_id) = 1
)
SELECT trip_id, column_name, old_value, new_value
FROM o
JOIN n USING (trip_id),
LATERAL (
    VALUES ('start_date', o.start_date, n.start_date),
           ('duration', o.duration::VARCHAR, n.duration::VARCHAR),
           ('start_station', o.start_station, n.start_station),
           ('end_station', o.end_station, n.end_station),
           ('end_date', o.end_date, n.end_date),
           ('bike_id', o.bike_id::VARCHAR, n.bike_id::VARCHAR),
           ('rider_type', o.rider_type, n.rider_type)
) AS fields (column_name, old_value, new_value)
WHERE old_value IS DISTINCT FROM new_value
