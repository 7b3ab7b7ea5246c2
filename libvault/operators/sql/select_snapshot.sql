WITH r AS (
  SELECT request_id, source_cluster, target_cluster, import_date, replace(source_cluster, ' ', '_') AS cluster_dir,
         CASE WHEN regexp_full_match(import_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(import_date, '%Y-%m-%d')::DATE END AS snapshot_date
  FROM restore_requests)
SELECT r.request_id, r.cluster_dir, r.snapshot_date, b.manifest_path IS NOT NULL AS found, b.manifest_path
FROM r LEFT JOIN backup_manifests b ON b.cluster_dir = r.cluster_dir AND b.snapshot_date = r.snapshot_date
