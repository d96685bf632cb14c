-- Every distinct row of the newer snapshot, typed, with the first reason to reject it.
WITH timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(start_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                THEN try_strptime(start_date, '%m/%d/%Y %H:%M') END AS started_at,
           CASE WHEN regexp_full_match(end_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                THEN try_strptime(end_date, '%m/%d/%Y %H:%M') END AS ended_at
    FROM (SELECT DISTINCT * FROM trip_data_new)
)
SELECT trip_id, started_at, ended_at, duration, start_station, end_station, bike_id, rider_type,
       CASE WHEN trip_id IS NULL THEN 'no_id'
            WHEN count(*) OVER (PARTITION BY trip_id) > 1 THEN 'conflicting_id'
            WHEN started_at IS NULL OR ended_at IS NULL THEN 'bad_date'
            WHEN ended_at < started_at THEN 'ends_before_start'
            WHEN duration IS NULL OR duration < 1 THEN 'bad_duration'
            WHEN coalesce(start_station, '') = '' OR coalesce(end_station, '') = ''
            THEN 'no_station' END AS reject_reason
FROM timed
