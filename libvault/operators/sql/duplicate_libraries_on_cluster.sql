WITH cur_fetch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
                 FROM library_status_docs WHERE payload IS NOT NULL AND json_valid(payload)) WHERE rn = 1),
cur_a AS (
  SELECT fetch_id, cluster_id, fetched_at, json_extract(payload, '$.library_statuses[*]') AS arr FROM cur_fetch
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
cur_e AS (
  SELECT fetch_id, cluster_id, fetched_at, unnest(generate_series(0, len(arr) - 1)) AS pos, arr FROM cur_a WHERE len(arr) > 0),
cur_x AS (
  SELECT fetch_id, cluster_id, fetched_at, CAST(pos AS INTEGER) AS pos, arr[pos + 1] AS el FROM cur_e),
cur_y AS (
  SELECT fetch_id, cluster_id, fetched_at, pos, el,
         CASE WHEN json_type(el, '$.library') = 'OBJECT' THEN json_keys(json_extract(el, '$.library'))[1] END AS lib_type,
         CASE WHEN json_type(el, '$.library') = 'OBJECT' THEN json_extract(json_extract(el, '$.library'), '$.*')[1] END AS val
  FROM cur_x),
cur AS (
  SELECT fetch_id, cluster_id, fetched_at, pos, lib_type,
         CASE WHEN lib_type IS NULL THEN NULL WHEN json_type(val) = 'VARCHAR' THEN json_extract_string(val, '$') ELSE CAST(val AS VARCHAR) END AS lib_value,
         CASE WHEN lib_type IS NULL THEN NULL ELSE json_type(val) = 'VARCHAR' END AS is_string,
         json_extract_string(el, '$.status') AS status,
         CAST(json_extract(el, '$.messages') AS VARCHAR[]) AS messages,
         json_extract(el, '$.library') AS library
  FROM cur_y)
SELECT cluster_id, lib_type, lib_value, list_sort(list(pos)) AS positions FROM cur WHERE lib_type IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
