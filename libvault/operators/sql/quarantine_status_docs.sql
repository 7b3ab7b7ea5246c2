SELECT fetch_id, cluster_id, fetched_at,
  CASE WHEN payload IS NULL THEN 'null_payload' WHEN NOT json_valid(payload) THEN 'invalid_json'
       WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
       WHEN json_type(payload, '$.library_statuses') NOT IN ('ARRAY', 'NULL') THEN 'bad_list' END AS reason
FROM library_status_docs
WHERE payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT'
   OR coalesce(json_type(payload, '$.library_statuses') NOT IN ('ARRAY', 'NULL'), FALSE)
