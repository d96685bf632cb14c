-- The number of rows that each nightly table must hold.
SELECT 'trip_summary' AS table_name, count(*) AS row_count
FROM (SELECT DISTINCT start_station, end_station FROM trip_data)
UNION ALL
SELECT 'trip_history', count(*)
FROM trip_data o
JOIN trip_data_new n ON o.trip_id = n.trip_id
WHERE o.start_date IS DISTINCT FROM n.start_date
   OR o.duration IS DISTINCT FROM n.duration
   OR o.start_station IS DISTINCT FROM n.start_station
UNION ALL
SELECT 'notifications', count(document)
FROM userdata_entry
WHERE contains(document_id, 'subscription_')
