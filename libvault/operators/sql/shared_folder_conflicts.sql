SELECT replace(cluster_name, ' ', '_') AS cluster_dir, count(*) AS n_clusters, count(DISTINCT cluster_name) AS n_names,
       list_sort(list(cluster_id)) AS cluster_ids, list_sort(list(DISTINCT cluster_name)) AS cluster_names
FROM compute_clusters GROUP BY 1 HAVING count(*) >= 2
