-- Counts and ranges of every column of both snapshots.
WITH both_sides AS (
    SELECT 'trip_data' AS table_name, true AS is_row, * FROM trip_data
    UNION ALL BY NAME
    SELECT 'trip_data_new' AS table_name, true AS is_row, * FROM trip_data_new
    UNION ALL BY NAME
    SELECT unnest(['trip_data', 'trip_data_new']) AS table_name, false AS is_row
)
SELECT table_name, column_name,
       count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND word IS NULL AND number IS NULL) AS null_count,
       count(*) FILTER (word = '') AS empty_count,
       count(DISTINCT word) + count(DISTINCT number) AS distinct_count,
       coalesce(min(word), min(number)::VARCHAR) AS min_value,
       coalesce(max(word), max(number)::VARCHAR) AS max_value,
       max(length(coalesce(word, number::VARCHAR)))::INTEGER AS max_length
FROM both_sides,
LATERAL (
    VALUES ('trip_id', trip_id, NULL), ('start_date', NULL, start_date),
           ('duration', duration, NULL), ('start_station', NULL, start_station),
           ('end_station', NULL, end_station), ('end_date', NULL, end_date),
           ('bike_id', bike_id, NULL), ('rider_type', NULL, rider_type)
) AS cells (column_name, number, word)
GROUP BY table_name, column_name
