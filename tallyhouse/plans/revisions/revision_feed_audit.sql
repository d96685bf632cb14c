-- Per load: deliveries, and the revisions that delete, came late or were already superseded.
WITH judged AS (
    SELECT *,
           load_date - changed_at::DATE AS lag_days,
           EXISTS (
               FROM trip_revisions e
               WHERE e.trip_id = r.trip_id
                 AND e.revision_id > r.revision_id
                 AND e.load_date < r.load_date
           ) AS is_stale
    FROM trip_revisions r
)
SELECT load_date,
       count(*) AS delivered,
       count(DISTINCT revision_id) AS revisions,
       count(DISTINCT revision_id) FILTER (is_delete) AS deletes,
       count(DISTINCT revision_id) FILTER (lag_days > 1) AS late,
       count(DISTINCT revision_id) FILTER (is_stale) AS stale,
       max(lag_days)::INTEGER AS max_lag_days
FROM judged
GROUP BY load_date
