-- Trips and ride time by month and city pair, with subtotals.
WITH timed AS (
    SELECT *,
           CASE WHEN regexp_full_match(start_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
                THEN try_strptime(start_date, '%m/%d/%Y %H:%M') END AS started_at
    FROM trip_data_new
),
placed AS (
    SELECT coalesce(strftime(started_at, '%Y-%m'), '(none)') AS trip_month,
           coalesce(s.city, '(none)') AS start_city,
           coalesce(e.city, '(none)') AS end_city,
           duration
    FROM timed
    LEFT JOIN stations s ON s.station = start_station
    LEFT JOIN stations e ON e.station = end_station
)
SELECT (grouping(trip_month) + grouping(start_city) + grouping(end_city))::INTEGER AS rollup_level,
       trip_month, start_city, end_city,
       count(*) AS trips,
       coalesce(sum(duration) FILTER (duration > 0), 0)::BIGINT AS total_seconds
FROM placed
GROUP BY ROLLUP (trip_month, start_city, end_city)
HAVING count(*) > 0
