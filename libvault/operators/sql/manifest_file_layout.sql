WITH saved AS (
  SELECT *, row_number() OVER (PARTITION BY cluster_dir, snapshot_date ORDER BY written_at DESC, manifest_path DESC) AS rn
  FROM backup_manifests
  WHERE json_valid(payload) AND json_type(payload, '$.library_statuses') = 'ARRAY'
    AND json_array_length(payload, '$.library_statuses') > 0
    AND cluster_dir NOT IN ('', '.') AND NOT contains(cluster_dir, '/') AND NOT contains(cluster_dir, '\')
    AND NOT contains(cluster_dir, '..'))
SELECT cluster_dir || '/' || strftime(snapshot_date, '%Y-%m-%d') || '/' || cluster_dir || '.json' AS file_path,
       cluster_dir, snapshot_date, payload AS payload_json,
       json_array_length(payload, '$.library_statuses')::BIGINT AS n_libraries
FROM saved WHERE rn = 1
