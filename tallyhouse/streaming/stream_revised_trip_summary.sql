-- Trips per station pair once every revised trip stands as its latest revision.
WITH latest AS (
    FROM trip_revisions
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision_id DESC) = 1
)
SELECT start_station, end_station, count(*) AS trips
FROM (
    SELECT start_station, end_station FROM trip_data_new ANTI JOIN latest USING (trip_id)
    UNION ALL
    SELECT start_station, end_station FROM latest WHERE NOT is_delete
)
GROUP BY start_station, end_station
