-- Rows, keys and bytes per kind of document.
SELECT CASE WHEN contains(document_id, 'subscription_') THEN 'subscription'
            WHEN starts_with(document_id, 'device_') THEN 'device'
            WHEN starts_with(document_id, 'account_') THEN 'account'
            ELSE 'other' END AS kind,
       count(*) AS row_count,
       count(DISTINCT document_id) AS distinct_keys,
       count(*) FILTER (document IS NULL) AS null_documents,
       coalesce(sum(strlen(document)), 0)::BIGINT AS document_bytes
FROM userdata_entry
GROUP BY kind
