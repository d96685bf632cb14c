-- The null id and the repeated ids, with their rows and distinct rows in each snapshot.
WITH both_sides AS (
    SELECT trip_id, t AS whole, false AS is_new FROM trip_data t
    UNION ALL
    SELECT trip_id, t, true FROM trip_data_new t
)
SELECT trip_id,
       count(*) FILTER (NOT is_new) AS old_rows,
       count(*) FILTER (is_new) AS new_rows,
       count(DISTINCT whole) FILTER (NOT is_new) AS old_variants,
       count(DISTINCT whole) FILTER (is_new) AS new_variants,
       CASE WHEN trip_id IS NULL THEN 0 ELSE old_rows * new_rows END AS join_rows
FROM both_sides
GROUP BY trip_id
HAVING trip_id IS NULL OR old_rows > 1 OR new_rows > 1
