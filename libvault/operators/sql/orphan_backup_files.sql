WITH m_a AS (
  SELECT manifest_path, cluster_dir, snapshot_date, json_extract(payload, '$.library_statuses[*]') AS arr FROM backup_manifests
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
m_e AS (
  SELECT manifest_path, cluster_dir, snapshot_date, unnest(generate_series(0, len(arr) - 1)) AS pos, arr FROM m_a WHERE len(arr) > 0),
m_x AS (
  SELECT manifest_path, cluster_dir, snapshot_date, CAST(pos AS INTEGER) AS pos, arr[pos + 1] AS el FROM m_e),
m_y AS (
  SELECT manifest_path, cluster_dir, snapshot_date, pos, el,
         CASE WHEN json_type(el, '$.library') = 'OBJECT' THEN json_keys(json_extract(el, '$.library'))[1] END AS lib_type,
         CASE WHEN json_type(el, '$.library') = 'OBJECT' THEN json_extract(json_extract(el, '$.library'), '$.*')[1] END AS val
  FROM m_x),
m AS (
  SELECT manifest_path, cluster_dir, snapshot_date, pos, lib_type,
         CASE WHEN lib_type IS NULL THEN NULL WHEN json_type(val) = 'VARCHAR' THEN json_extract_string(val, '$') ELSE CAST(val AS VARCHAR) END AS lib_value,
         CASE WHEN lib_type IS NULL THEN NULL ELSE json_type(val) = 'VARCHAR' END AS is_string,
         json_extract_string(el, '$.status') AS status,
         CAST(json_extract(el, '$.messages') AS VARCHAR[]) AS messages,
         json_extract(el, '$.library') AS library
  FROM m_y),
acc AS (SELECT manifest_path AS uri FROM backup_manifests
        UNION SELECT 'dbfs:/lib-backups/' || cluster_dir || '/' || strftime(snapshot_date, '%Y-%m-%d') || '/' || regexp_extract(lib_value, '([^/]*)$', 1)
        FROM m WHERE is_string AND (starts_with(lib_value, 'dbfs') OR starts_with(lib_value, 'abfss') OR starts_with(lib_value, 's3')) AND coalesce(lower(status) <> 'failed', TRUE))
SELECT uri, size_bytes, modified_at FROM storage_objects
WHERE starts_with(uri, 'dbfs:/lib-backups/') AND uri NOT IN (SELECT uri FROM acc WHERE uri IS NOT NULL)
