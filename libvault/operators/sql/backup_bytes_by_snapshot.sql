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
p AS (
  SELECT manifest_path, cluster_dir, snapshot_date, pos, lib_type, lib_value AS src,
         'dbfs:/lib-backups/' || cluster_dir || '/' || strftime(snapshot_date, '%Y-%m-%d') || '/' || regexp_extract(lib_value, '([^/]*)$', 1) AS dst
  FROM m WHERE lib_type IS NOT NULL AND coalesce(lower(status) <> 'failed', TRUE) AND is_string AND (starts_with(lib_value, 'dbfs') OR starts_with(lib_value, 'abfss') OR starts_with(lib_value, 's3'))),
v AS (SELECT manifest_path, cluster_dir, snapshot_date, payload FROM backup_manifests WHERE payload IS NOT NULL AND json_valid(payload)),
f AS (SELECT manifest_path, count(*) AS n_files, count(DISTINCT src) AS n_distinct_files FROM p GROUP BY manifest_path),
ds AS (SELECT DISTINCT manifest_path, src FROM p),
b AS (SELECT ds.manifest_path, coalesce(sum(s.size_bytes), 0) AS bytes, count(*) FILTER (WHERE s.uri IS NULL) AS n_missing
      FROM ds LEFT JOIN storage_objects s ON s.uri = ds.src GROUP BY ds.manifest_path)
SELECT v.manifest_path, v.cluster_dir, v.snapshot_date,
       coalesce(CASE WHEN json_type(v.payload, '$.library_statuses') = 'ARRAY' THEN json_array_length(v.payload, '$.library_statuses') END, 0) AS n_libraries,
       coalesce(f.n_files, 0) AS n_files, coalesce(f.n_distinct_files, 0) AS n_distinct_files,
       coalesce(b.bytes, 0)::BIGINT AS bytes, coalesce(b.n_missing, 0) AS n_missing
FROM v LEFT JOIN f USING (manifest_path) LEFT JOIN b USING (manifest_path)
