WITH x AS (SELECT manifest_path, cluster_dir, snapshot_date,
  CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN 'invalid_json'
       WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
       WHEN json_type(payload, '$.library_statuses') IS DISTINCT FROM 'ARRAY' OR json_array_length(payload, '$.library_statuses') = 0 THEN 'no_libraries'
       WHEN cluster_name IS NOT NULL AND replace(cluster_name, ' ', '_') <> cluster_dir THEN 'dir_mismatch' END AS reason
  FROM backup_manifests)
SELECT * FROM x WHERE reason IS NOT NULL
