WITH r AS (
  SELECT request_id, source_cluster, target_cluster, import_date, replace(source_cluster, ' ', '_') AS cluster_dir,
         CASE WHEN regexp_full_match(import_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(import_date, '%Y-%m-%d')::DATE END AS snapshot_date
  FROM restore_requests),
nm AS (SELECT cluster_name, count(*) AS n, min(cluster_id) AS id FROM compute_clusters GROUP BY cluster_name),
st AS (
  SELECT r.*, b.manifest_path, b.payload, nm.id AS target_id,
         CASE WHEN r.snapshot_date IS NULL THEN 'bad_date' WHEN b.manifest_path IS NULL THEN 'no_snapshot'
              WHEN b.payload IS NULL OR NOT json_valid(b.payload) THEN 'unreadable'
              WHEN nm.n IS NULL THEN 'unknown_target' WHEN nm.n > 1 THEN 'ambiguous_target' ELSE 'ok' END AS status
  FROM r LEFT JOIN backup_manifests b ON b.cluster_dir = r.cluster_dir AND b.snapshot_date = r.snapshot_date
         LEFT JOIN nm ON nm.cluster_name = r.target_cluster),
okr AS (SELECT DISTINCT manifest_path, cluster_dir, snapshot_date, payload FROM st WHERE status = 'ok'),
m_a AS (
  SELECT manifest_path, cluster_dir, snapshot_date, json_extract(payload, '$.library_statuses[*]') AS arr FROM okr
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
pth AS (SELECT DISTINCT manifest_path, 'dbfs:/lib-backups/' || cluster_dir || '/' || strftime(snapshot_date, '%Y-%m-%d') || '/' || regexp_extract(lib_value, '([^/]*)$', 1) AS dst
        FROM m WHERE lib_type IS NOT NULL AND coalesce(lower(status) <> 'failed', TRUE) AND is_string AND (starts_with(lib_value, 'dbfs') OR starts_with(lib_value, 'abfss') OR starts_with(lib_value, 's3'))),
lg AS (SELECT DISTINCT regexp_replace(substr(message, strpos(message, '->') + 2), '^\s+|\s+$', '', 'g') AS dst
       FROM (SELECT DISTINCT ON (unique_identifier) * FROM export_audit) WHERE contains(message, ' : LIBRARY_EXPORT : Library Exported to -> ')),
cnt AS (SELECT manifest_path, count(*) AS n, count(lg.dst) AS k FROM pth LEFT JOIN lg USING (dst) GROUP BY manifest_path)
SELECT st.request_id, st.manifest_path, coalesce(cnt.n, 0) AS n_backup_paths, coalesce(cnt.k, 0) AS n_logged,
       coalesce(cnt.n, 0) - coalesce(cnt.k, 0) AS n_unlogged, coalesce(cnt.n, 0) = coalesce(cnt.k, 0) AS fully_logged
FROM st LEFT JOIN cnt USING (manifest_path) WHERE st.status = 'ok'
