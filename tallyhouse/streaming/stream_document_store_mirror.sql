-- Each key's latest write, or its greatest dumped document if it was never mutated.
WITH latest AS (
    FROM userdata_mutations
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY mutation_id DESC) = 1
)
SELECT document_id, document, mutation_id FROM latest WHERE NOT is_delete
UNION ALL
SELECT document_id, max(document), NULL
FROM userdata_entry ANTI JOIN latest USING (document_id)
WHERE document_id IS NOT NULL
GROUP BY document_id
