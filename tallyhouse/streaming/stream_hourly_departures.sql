-- Distinct trips per start station and hour.
WITH timed AS (
    SELECT trip_id, start_station,
           CASE WHEN regexp_full_match(start_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                THEN try_strptime(start_date, '%m/%d/%Y %H:%M') END AS started_at
    FROM trip_data_new
)
SELECT start_station, date_trunc('hour', started_at) AS hour_start,
       count(DISTINCT trip_id) AS departures
FROM timed
WHERE trip_id IS NOT NULL AND start_station IS NOT NULL AND started_at IS NOT NULL
GROUP BY start_station, hour_start
