WITH l AS (SELECT cluster_dir, max(snapshot_date) AS d FROM backup_manifests GROUP BY cluster_dir),
c AS (SELECT cluster_id, cluster_name, replace(cluster_name, ' ', '_') AS cluster_dir FROM compute_clusters)
SELECT c.cluster_id, c.cluster_name, c.cluster_dir, l.d AS last_snapshot_date, CAST(DATE '2026-11-30' - l.d AS INTEGER) AS days_since
FROM c LEFT JOIN l USING (cluster_dir) WHERE l.d IS NULL OR DATE '2026-11-30' - l.d > 7
