WITH s AS (SELECT DISTINCT ON (request_id, pos) * FROM manual_specs),
k AS (SELECT *, lower(regexp_replace(raw_key, '^\s+|\s+$', '', 'g')) AS k FROM s),
j AS (SELECT request_id, pos, target_cluster,
       CASE WHEN k = 'maven' THEN json_object('maven', json_object('coordinates', raw_value))::VARCHAR
            WHEN k IN ('pypi', 'cran') THEN json_object(k, json_object('package', raw_value))::VARCHAR
            ELSE json_object(raw_key, raw_value)::VARCHAR END AS spec FROM k),
g AS (SELECT request_id, arg_min(target_cluster, pos) AS target_cluster, CAST(count(*) AS INTEGER) AS n_libraries,
             '[' || string_agg(spec, ',' ORDER BY pos) || ']' AS libraries_json FROM j GROUP BY request_id),
nm AS (SELECT cluster_name, count(*) AS n, min(cluster_id) AS id FROM compute_clusters GROUP BY cluster_name)
SELECT g.request_id, g.target_cluster, CASE WHEN nm.n = 1 THEN nm.id END AS target_cluster_id,
       CASE WHEN nm.n = 1 THEN 'ok' WHEN nm.n IS NULL THEN 'unknown' ELSE 'ambiguous' END AS resolution,
       g.n_libraries, g.libraries_json
FROM g LEFT JOIN nm ON nm.cluster_name = g.target_cluster
