-- Per station pair: the old count, the rows added and removed, and the new count.
WITH triples AS (
    SELECT trip_id, start_station, end_station, sum(1 - side) AS was, sum(side) AS now
    FROM (SELECT *, 0 AS side FROM trip_data UNION ALL SELECT *, 1 FROM trip_data_new)
    GROUP BY ALL
)
SELECT start_station, end_station,
       sum(was)::BIGINT AS old_trips,
       sum(greatest(now - was, 0))::BIGINT AS added,
       sum(greatest(was - now, 0))::BIGINT AS removed,
       sum(now)::BIGINT AS trips
FROM triples
GROUP BY start_station, end_station
