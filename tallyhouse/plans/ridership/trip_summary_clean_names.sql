-- Trips per station pair after folding case, blanks and Unicode form.
WITH folded AS (
    SELECT count(*) AS trips,
           list_transform([start_station, end_station], lambda name: nullif(
               trim(regexp_replace(lower(nfc_normalize(name)), '[ \t\n\v\f\r]+', ' ', 'g'), ' '), ''
           )) AS names
    FROM trip_data_new
    GROUP BY start_station, end_station
)
SELECT names[1] AS start_station, names[2] AS end_station,
       sum(trips)::BIGINT AS trips, count(*) AS spellings
FROM folded
GROUP BY names[1], names[2]
