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
  SELECT manifest_path, json_extract(payload, '$.library_statuses[*]') AS arr FROM okr
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
m_e AS (
  SELECT manifest_path, unnest(generate_series(0, len(arr) - 1)) AS pos, arr FROM m_a WHERE len(arr) > 0),
m_x AS (
  SELECT manifest_path, CAST(pos AS INTEGER) AS pos, arr[pos + 1] AS el FROM m_e),
m_y AS (
  SELECT manifest_path, pos, el,
         CASE WHEN json_type(el, '$.library') = 'OBJECT' THEN json_keys(json_extract(el, '$.library'))[1] END AS lib_type,
         CASE WHEN json_type(el, '$.library') = 'OBJECT' THEN json_extract(json_extract(el, '$.library'), '$.*')[1] END AS val
  FROM m_x),
m AS (
  SELECT manifest_path, pos, lib_type,
         CASE WHEN lib_type IS NULL THEN NULL WHEN json_type(val) = 'VARCHAR' THEN json_extract_string(val, '$') ELSE CAST(val AS VARCHAR) END AS lib_value,
         CASE WHEN lib_type IS NULL THEN NULL ELSE json_type(val) = 'VARCHAR' END AS is_string,
         json_extract_string(el, '$.status') AS status,
         CAST(json_extract(el, '$.messages') AS VARCHAR[]) AS messages,
         json_extract(el, '$.library') AS library
  FROM m_y),
want AS (SELECT DISTINCT st.request_id, st.target_id, m.lib_type, m.lib_value FROM st JOIN m USING (manifest_path)
         WHERE st.status = 'ok' AND m.lib_type IS NOT NULL),
cur_fetch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                 FROM library_status_docs WHERE payload IS NOT NULL AND json_valid(payload)) WHERE rn = 1),
cur_a AS (
  SELECT fetch_id, cluster_id, fetched_at, json_extract(payload, '$.library_statuses[*]') AS arr FROM cur_fetch
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
cur_e AS (
  SELECT fetch_id, cluster_id, fetched_at, unnest(generate_series(0, len(arr) - 1)) AS pos, arr FROM cur_a WHERE len(arr) > 0),
cur_x AS (
  SELECT fetch_id, cluster_id, fetched_at, CAST(pos AS INTEGER) AS pos, arr[pos + 1] AS el FROM cur_e),
cur_y AS (
  SELECT fetch_id, cluster_id, fetched_at, pos, el,
         CASE WHEN json_type(el, '$.library') = 'OBJECT' THEN json_keys(json_extract(el, '$.library'))[1] END AS lib_type,
         CASE WHEN json_type(el, '$.library') = 'OBJECT' THEN json_extract(json_extract(el, '$.library'), '$.*')[1] END AS val
  FROM cur_x),
cur AS (
  SELECT fetch_id, cluster_id, fetched_at, pos, lib_type,
         CASE WHEN lib_type IS NULL THEN NULL WHEN json_type(val) = 'VARCHAR' THEN json_extract_string(val, '$') ELSE CAST(val AS VARCHAR) END AS lib_value,
         CASE WHEN lib_type IS NULL THEN NULL ELSE json_type(val) = 'VARCHAR' END AS is_string,
         json_extract_string(el, '$.status') AS status,
         CAST(json_extract(el, '$.messages') AS VARCHAR[]) AS messages,
         json_extract(el, '$.library') AS library
  FROM cur_y),
have AS (SELECT DISTINCT cluster_id, lib_type, lib_value FROM cur WHERE lib_type IS NOT NULL)
SELECT request_id, target_id AS target_cluster_id, lib_type, lib_value FROM want
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.cluster_id = want.target_id AND h.lib_type = want.lib_type AND h.lib_value = want.lib_value)
