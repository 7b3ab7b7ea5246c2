SELECT c.cluster_id, c.cluster_name AS current_name, list_sort(list(DISTINCT m.cluster_name)) AS old_names,
       max(m.snapshot_date) AS last_old_date
FROM backup_manifests m JOIN compute_clusters c ON c.cluster_id = m.cluster_id
WHERE m.cluster_id IS NOT NULL AND m.cluster_name IS NOT NULL AND m.cluster_name <> c.cluster_name
GROUP BY c.cluster_id, c.cluster_name
