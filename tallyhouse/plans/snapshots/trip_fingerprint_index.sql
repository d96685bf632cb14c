-- A portable fingerprint per distinct combination of id and tracked values.
SELECT trip_id,
       md5(strlen(trip_id::VARCHAR) || ':' || trip_id
           || '|' || coalesce(strlen(start_date) || ':' || start_date, 'N')
           || '|' || coalesce(strlen(duration::VARCHAR) || ':' || duration, 'N')
           || '|' || coalesce(strlen(start_station) || ':' || start_station, 'N')) AS fingerprint,
       count(*) AS row_count
FROM trip_data
WHERE trip_id IS NOT NULL
GROUP BY trip_id, start_date, duration, start_station
