WITH v AS (SELECT * FROM library_status_docs WHERE payload IS NOT NULL AND json_valid(payload)),
f AS (SELECT fetch_id, cluster_id, fetched_at, row_number() OVER (PARTITION BY cluster_id ORDER BY fetched_at, fetch_id) AS s FROM v),
e_a AS (
  SELECT fetch_id, json_extract(payload, '$.library_statuses[*]') AS arr FROM v
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
e_e AS (
  SELECT fetch_id, unnest(generate_series(0, len(arr) - 1)) AS pos, arr FROM e_a WHERE len(arr) > 0),
e_x AS (
  SELECT fetch_id, CAST(pos AS INTEGER) AS pos, arr[pos + 1] AS el FROM e_e),
e_y AS (
  SELECT fetch_id, pos, el,
         CASE WHEN json_type(el, '$.library') = 'OBJECT' THEN json_keys(json_extract(el, '$.library'))[1] END AS lib_type,
         CASE WHEN json_type(el, '$.library') = 'OBJECT' THEN json_extract(json_extract(el, '$.library'), '$.*')[1] END AS val
  FROM e_x),
e AS (
  SELECT fetch_id, pos, lib_type,
         CASE WHEN lib_type IS NULL THEN NULL WHEN json_type(val) = 'VARCHAR' THEN json_extract_string(val, '$') ELSE CAST(val AS VARCHAR) END AS lib_value,
         CASE WHEN lib_type IS NULL THEN NULL ELSE json_type(val) = 'VARCHAR' END AS is_string,
         json_extract_string(el, '$.status') AS status,
         CAST(json_extract(el, '$.messages') AS VARCHAR[]) AS messages,
         json_extract(el, '$.library') AS library
  FROM e_y),
pr AS (SELECT DISTINCT f.cluster_id, e.lib_type, e.lib_value, f.s FROM e JOIN f USING (fetch_id) WHERE e.lib_type IS NOT NULL),
g AS (SELECT *, s - row_number() OVER (PARTITION BY cluster_id, lib_type, lib_value ORDER BY s) AS grp FROM pr),
runs AS (SELECT cluster_id, lib_type, lib_value, min(s) AS s0, max(s) AS s1 FROM g GROUP BY cluster_id, lib_type, lib_value, grp)
SELECT r.cluster_id, r.lib_type, r.lib_value, a.fetched_at AS valid_from, b.fetched_at AS valid_to, r.s1 - r.s0 + 1 AS n_fetches
FROM runs r JOIN f a ON a.cluster_id = r.cluster_id AND a.s = r.s0 LEFT JOIN f b ON b.cluster_id = r.cluster_id AND b.s = r.s1 + 1
