SELECT cluster_dir, count(*) AS n_snapshots,
       count(*) FILTER (WHERE CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN
                          CASE WHEN json_type(payload, '$.library_statuses') = 'ARRAY'
                               THEN json_array_length(payload, '$.library_statuses') > 0 ELSE FALSE END
                          ELSE FALSE END) AS n_readable,
       min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, list_sort(list(snapshot_date)) AS dates,
       coalesce(list_sort(list(DISTINCT cluster_name) FILTER (WHERE cluster_name IS NOT NULL)), []) AS cluster_names
FROM backup_manifests GROUP BY cluster_dir
