WITH mentioned AS (
    SELECT unnest([start_station, end_station]) AS name FROM trip_data_new
), spellings AS (
    SELECT name,
           nullif(trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\n\v\f\r]+', ' ', 'g'), ' '), '')
               AS folded
    FROM (SELECT name FROM mentioned UNION SELECT station FROM stations)
), known AS (
    SELECT folded, min(station) AS likely_station
    FROM stations JOIN spellings ON name = station
    GROUP BY folded
)
SELECT name, count(*) AS mentions, likely_station
FROM mentioned JOIN spellings USING (name) LEFT JOIN known USING (folded)
WHERE name NOT IN (SELECT station FROM stations)
GROUP BY name, likely_station
