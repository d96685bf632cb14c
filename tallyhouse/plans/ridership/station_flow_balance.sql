-- Departures and arrivals per station and day, with the running surplus.
WITH movements (station, moment, bikes) AS (
    SELECT start_station, start_date, -1 FROM trip_data_new
    UNION ALL
    SELECT end_station, end_date, 1 FROM trip_data_new
),
dated AS (
    SELECT station, bikes,
           (CASE WHEN regexp_full_match(moment, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                 THEN try_strptime(moment, '%m/%d/%Y %H:%M') END)::DATE AS trip_day
    FROM movements
)
SELECT station, trip_day,
       count(*) FILTER (bikes < 0) AS departures,
       count(*) FILTER (bikes > 0) AS arrivals,
       sum(bikes)::BIGINT AS net_flow,
       (sum(sum(bikes)) OVER (PARTITION BY station ORDER BY trip_day))::BIGINT AS running_net
FROM dated
WHERE station IS NOT NULL AND trip_day IS NOT NULL
GROUP BY station, trip_day
