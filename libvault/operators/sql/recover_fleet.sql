WITH readable AS (
  SELECT cluster_dir, snapshot_date, written_at, manifest_path, CASE WHEN json_valid(payload) THEN payload END AS payload
  FROM backup_manifests),
newest AS (
  SELECT *, json_array_length(payload, '$.library_statuses')::BIGINT AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster_dir ORDER BY snapshot_date DESC, written_at DESC, manifest_path DESC) AS rn
    FROM readable WHERE json_type(payload, '$.library_statuses') = 'ARRAY'
      AND json_array_length(payload, '$.library_statuses') > 0) WHERE rn = 1),
entry AS (
  SELECT cluster_dir, snapshot_date, pos, json_extract(payload, '$.library_statuses[' || pos || ']') AS el
  FROM (SELECT *, unnest(generate_series(0, n - 1)) AS pos FROM newest)),
library AS (
  SELECT cluster_dir, snapshot_date, pos, lower(json_extract_string(el, '$.status')) AS status, json_extract(el, '$.library') AS lib,
         json_keys(json_extract(el, '$.library'))[1] AS lib_type, json_extract(json_extract(el, '$.library'), '$.*')[1] AS val
  FROM entry WHERE json_type(el, '$.library') = 'OBJECT'),
source AS (
  SELECT *, CASE WHEN json_type(val) = 'VARCHAR' AND status IS DISTINCT FROM 'failed'
                  AND regexp_matches(json_extract_string(val, '$'), '^(dbfs|abfss|s3)') THEN json_extract_string(val, '$') END AS src
  FROM library),
placed AS (
  SELECT *, 'dbfs:/lib-backups/' || cluster_dir || '/' || strftime(snapshot_date, '%Y-%m-%d') || '/'
            || regexp_extract(src, '[^/]*$') AS dst FROM source),
judged AS (
  SELECT *, CASE WHEN src IS NULL THEN 'unchanged' WHEN dst IN (SELECT uri FROM storage_objects) THEN 'backup'
                 WHEN src IN (SELECT uri FROM storage_objects) THEN 'source' ELSE 'lost' END AS origin FROM placed),
lists AS (
  SELECT cluster_dir, count(*) FILTER (WHERE origin = 'backup') AS n_from_backup,
         count(*) FILTER (WHERE origin = 'source') AS n_from_source, count(*) FILTER (WHERE origin = 'lost') AS n_lost,
         count(*) FILTER (WHERE origin = 'unchanged') AS n_unchanged,
         string_agg(CASE origin WHEN 'backup' THEN '{' || to_json(lib_type) || ':' || to_json(dst) || '}'
                                WHEN 'lost' THEN NULL ELSE lib::VARCHAR END, ',' ORDER BY pos) AS specs
  FROM judged GROUP BY cluster_dir)
SELECT c.cluster_id, n.snapshot_date, coalesce(n_from_backup, 0) AS n_from_backup, coalesce(n_from_source, 0) AS n_from_source,
       coalesce(n_lost, 0) AS n_lost, coalesce(n_unchanged, 0) AS n_unchanged,
       CASE WHEN n.snapshot_date IS NOT NULL THEN '[' || coalesce(specs, '') || ']' END AS libraries_json
FROM compute_clusters c LEFT JOIN newest n ON n.cluster_dir = replace(c.cluster_name, ' ', '_')
     LEFT JOIN lists l ON l.cluster_dir = n.cluster_dir
