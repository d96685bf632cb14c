-- The snapshot with every revised trip replaced by its latest revision.
WITH latest AS (
    FROM trip_revisions
    QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision_id DESC) = 1
)
SELECT *, NULL::BIGINT AS revision_id FROM trip_data_new ANTI JOIN latest USING (trip_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, load_date, is_delete) FROM latest WHERE NOT is_delete
