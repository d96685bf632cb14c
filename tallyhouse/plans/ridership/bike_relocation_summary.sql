-- How often a bike's next trip began away from where its last one ended.
WITH rides AS (
    SELECT DISTINCT bike_id, trip_id, start_station, end_station,
           CASE WHEN regexp_full_match(start_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                THEN try_strptime(start_date, '%m/%d/%Y %H:%M') END AS started_at
    FROM trip_data_new
),
neighbours AS (
    SELECT bike_id, trip_id, start_station AS to_station,
           lag(trip_id) OVER bike AS last_trip_id,
           lag(end_station) OVER bike AS from_station
    FROM rides
    WHERE bike_id IS NOT NULL AND trip_id IS NOT NULL AND started_at IS NOT NULL
    WINDOW bike AS (
        PARTITION BY bike_id
        ORDER BY started_at, trip_id, start_station NULLS FIRST, end_station NULLS FIRST
    )
)
SELECT from_station, to_station, count(*) AS relocations, count(DISTINCT bike_id) AS bikes
FROM neighbours
WHERE trip_id <> last_trip_id AND from_station <> to_station
GROUP BY from_station, to_station
