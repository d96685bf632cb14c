-- Corrections per start station, counted over all pairs of rows with equal id.
WITH pairs AS (
    SELECT o.start_station,
           o.start_date IS DISTINCT FROM n.start_date AS by_date,
           o.duration IS DISTINCT FROM n.duration AS by_duration,
           o.start_station IS DISTINCT FROM n.start_station AS by_station,
           n.duration::BIGINT - o.duration AS gained
    FROM trip_data o
    JOIN trip_data_new n USING (trip_id)
)
SELECT start_station,
       count(*) AS compared,
       count(*) FILTER (by_date OR by_duration OR by_station) AS changed,
       count(*) FILTER (by_date) AS date_changes,
       count(*) FILTER (by_duration) AS duration_changes,
       count(*) FILTER (by_station) AS station_changes,
       changed / compared AS changed_share,
       coalesce(sum(gained), 0)::BIGINT AS net_seconds
FROM pairs
GROUP BY start_station
