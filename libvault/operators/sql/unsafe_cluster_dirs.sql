WITH c AS (SELECT cluster_id, cluster_name, replace(cluster_name, ' ', '_') AS d FROM compute_clusters)
SELECT cluster_id, cluster_name, d AS cluster_dir,
       CASE WHEN d = '' THEN 'empty' WHEN contains(d, '/') OR contains(d, '\') THEN 'slash' ELSE 'dot_segment' END AS reason
FROM c WHERE d = '' OR contains(d, '/') OR contains(d, '\') OR d = '.' OR contains(d, '..')
