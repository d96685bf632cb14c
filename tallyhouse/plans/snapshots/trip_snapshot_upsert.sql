-- One row per trip: the newer snapshot's greatest row, or else the base snapshot's.
WITH reduced AS (
    FROM (SELECT *, 0 AS side FROM trip_data UNION ALL SELECT *, 1 FROM trip_data_new)
    WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, side
        ORDER BY start_date DESC, duration DESC, start_station DESC, end_station DESC,
                 end_date DESC, bike_id DESC, rider_type DESC
    ) = 1
),
o AS (SELECT * EXCLUDE (side) FROM reduced WHERE side = 0),
n AS (SELECT * EXCLUDE (side) FROM reduced WHERE side = 1)
SELECT *, 'kept' AS merge_action FROM o ANTI JOIN n USING (trip_id)
UNION ALL
SELECT *, 'inserted' FROM n ANTI JOIN o USING (trip_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM n INTERSECT FROM o)
UNION ALL
SELECT *, 'updated' FROM (FROM n EXCEPT FROM o) SEMI JOIN o USING (trip_id)
