WITH roles AS (
  SELECT request_id, 'source' AS role, source_cluster AS name FROM restore_requests
  UNION ALL SELECT request_id, 'target', target_cluster FROM restore_requests),
m AS (SELECT cluster_name, count(*) AS n, min(cluster_id) AS id FROM compute_clusters GROUP BY cluster_name)
SELECT request_id, role, name, coalesce(n, 0) AS n_matches,
       CASE WHEN coalesce(n, 0) = 1 THEN 'ok' WHEN coalesce(n, 0) = 0 THEN 'unknown' ELSE 'ambiguous' END AS resolution,
       CASE WHEN n = 1 THEN id END AS cluster_id
FROM roles LEFT JOIN m ON m.cluster_name = roles.name
