-- The export lines that are eight well-quoted fields with a trip id and fitting integers.
WITH matched AS (
    SELECT line_id, file_name,
           list_transform(
               regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
               lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           ) AS f
    FROM trip_export_lines
    WHERE regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*)){8}')
),
typed AS (
    SELECT line_id, file_name, f,
           TRY_CAST(regexp_extract(f[1], '^-?[0-9]+$') AS BIGINT) AS trip_id,
           f[2] AS start_date,
           TRY_CAST(regexp_extract(f[3], '^-?[0-9]+$') AS INTEGER) AS duration,
           f[4] AS start_station, f[5] AS end_station, f[6] AS end_date,
           TRY_CAST(regexp_extract(f[7], '^-?[0-9]+$') AS BIGINT) AS bike_id,
           f[8] AS rider_type
    FROM matched
)
SELECT * EXCLUDE (f)
FROM typed
WHERE trip_id IS NOT NULL
  AND (f[3] IS NULL OR duration IS NOT NULL)
  AND (f[7] IS NULL OR bike_id IS NOT NULL)
