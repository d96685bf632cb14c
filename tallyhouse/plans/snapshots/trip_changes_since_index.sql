WITH unknown AS (
    SELECT trip_id, start_date, duration, start_station FROM trip_data_new WHERE trip_id IS NOT NULL
    EXCEPT
    SELECT trip_id, start_date, duration, start_station FROM trip_data
)
SELECT *,
       CASE WHEN trip_id IN (SELECT trip_id FROM trip_data) THEN 'updated' ELSE 'inserted' END
           AS change_type
FROM unknown
