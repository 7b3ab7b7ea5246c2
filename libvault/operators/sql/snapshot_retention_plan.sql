WITH r AS (SELECT manifest_path, cluster_dir, snapshot_date,
             CAST(row_number() OVER (PARTITION BY cluster_dir ORDER BY snapshot_date DESC) AS INTEGER) AS rank FROM backup_manifests),
w AS (SELECT DISTINCT replace(source_cluster, ' ', '_') AS cluster_dir, import_date FROM restore_requests WHERE import_date IS NOT NULL),
x AS (SELECT r.*, CASE WHEN rank <= 3 THEN 'recent'
                      WHEN EXISTS (SELECT 1 FROM w WHERE w.cluster_dir = r.cluster_dir AND w.import_date = strftime(r.snapshot_date, '%Y-%m-%d')) THEN 'requested'
                      ELSE 'expired' END AS reason FROM r)
SELECT manifest_path, cluster_dir, snapshot_date, rank, reason <> 'expired' AS keep, reason FROM x
