-- The trips whose set of distinct rows differs between the snapshots.
WITH differing AS (
    (FROM trip_data EXCEPT FROM trip_data_new) UNION (FROM trip_data_new EXCEPT FROM trip_data)
),
old_tracked AS (SELECT trip_id, start_date, duration, start_station FROM trip_data),
new_tracked AS (SELECT trip_id, start_date, duration, start_station FROM trip_data_new),
updated AS (
    (FROM old_tracked EXCEPT FROM new_tracked) UNION (FROM new_tracked EXCEPT FROM old_tracked)
)
SELECT trip_id,
       CASE WHEN o.copies IS NULL THEN 'inserted'
            WHEN n.copies IS NULL THEN 'deleted'
            WHEN trip_id IN (SELECT trip_id FROM updated) THEN 'updated'
            ELSE 'untracked' END AS change_type,
       coalesce(o.copies, 0) AS old_rows,
       coalesce(n.copies, 0) AS new_rows
FROM (SELECT DISTINCT trip_id FROM differing WHERE trip_id IS NOT NULL)
LEFT JOIN (SELECT trip_id, count(*) AS copies FROM trip_data GROUP BY ALL) o USING (trip_id)
LEFT JOIN (SELECT trip_id, count(*) AS copies FROM trip_data_new GROUP BY ALL) n USING (trip_id)
