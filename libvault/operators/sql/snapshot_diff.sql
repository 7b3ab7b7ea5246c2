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
s AS (SELECT DISTINCT cluster_dir, snapshot_date, lib_type, lib_value FROM m WHERE lib_type IS NOT NULL),
o AS (SELECT cluster_dir, snapshot_date, lag(snapshot_date) OVER (PARTITION BY cluster_dir ORDER BY snapshot_date) AS prev_date
      FROM backup_manifests WHERE payload IS NOT NULL AND json_valid(payload))
SELECT o.cluster_dir, o.snapshot_date, o.prev_date, 'added' AS change, s.lib_type, s.lib_value
FROM o JOIN s ON s.cluster_dir = o.cluster_dir AND s.snapshot_date = o.snapshot_date
WHERE o.prev_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s t WHERE t.cluster_dir = o.cluster_dir AND t.snapshot_date = o.prev_date AND t.lib_type = s.lib_type AND t.lib_value = s.lib_value)
UNION ALL
SELECT o.cluster_dir, o.snapshot_date, o.prev_date, 'removed', s.lib_type, s.lib_value
FROM o JOIN s ON s.cluster_dir = o.cluster_dir AND s.snapshot_date = o.prev_date
WHERE o.prev_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s t WHERE t.cluster_dir = o.cluster_dir AND t.snapshot_date = o.snapshot_date AND t.lib_type = s.lib_type AND t.lib_value = s.lib_value)
