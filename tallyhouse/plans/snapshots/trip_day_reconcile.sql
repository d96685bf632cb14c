-- Per start day: both row counts, and whether the rows differ as multisets.
WITH copies AS (
    SELECT * EXCLUDE (side), sum(1 - side) AS was, sum(side) AS now
    FROM (SELECT *, 0 AS side FROM trip_data UNION ALL SELECT *, 1 FROM trip_data_new)
    GROUP BY ALL
)
SELECT (CASE WHEN regexp_full_match(start_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
             THEN try_strptime(start_date, '%m/%d/%Y %H:%M') END)::DATE AS start_day,
       sum(was)::BIGINT AS old_rows,
       sum(now)::BIGINT AS new_rows,
       bool_or(was <> now) AS differs
FROM copies
GROUP BY start_day
