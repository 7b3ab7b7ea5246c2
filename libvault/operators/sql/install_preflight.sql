WITH one_name AS (
  SELECT cluster_name, min(cluster_id) AS id FROM compute_clusters GROUP BY cluster_name HAVING count(*) = 1),
wanted AS (
  SELECT DISTINCT s.request_id, s.pos, o.id AS target, lower(regexp_replace(s.raw_key, '^\s+|\s+$', '', 'g')) AS lib_type, s.raw_value
  FROM manual_specs s JOIN one_name o ON o.cluster_name = s.target_cluster WHERE s.raw_value IS NOT NULL),
cur AS (
  SELECT * FROM (
    SELECT cluster_id, payload, row_number() OVER (PARTITION BY cluster_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM (SELECT cluster_id, fetched_at, fetch_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM library_status_docs)
    WHERE payload IS NOT NULL) WHERE rn = 1 AND json_type(payload, '$.library_statuses') = 'ARRAY'),
entry AS (
  SELECT cluster_id, json_extract(payload, '$.library_statuses[' || pos || '].library') AS lib
  FROM (SELECT *, unnest(generate_series(0, json_array_length(payload, '$.library_statuses')::BIGINT - 1)) AS pos FROM cur)),
typed AS (
  SELECT cluster_id, json_keys(lib)[1] AS lib_type, json_extract(lib, '$.*')[1] AS val FROM entry WHERE json_type(lib) = 'OBJECT'),
have AS (
  SELECT DISTINCT cluster_id, lib_type, CASE WHEN json_type(val) = 'VARCHAR' THEN json_extract_string(val, '$')
         WHEN lib_type = 'maven' THEN json_extract_string(val, '$.coordinates')
         WHEN lib_type IN ('pypi', 'cran') THEN json_extract_string(val, '$.package') END AS value FROM typed),
packaged AS (
  SELECT *, CASE WHEN lib_type = 'maven' AND contains(value, ':') THEN regexp_extract(value, '^(.*):', 1, 's')
                 WHEN lib_type = 'pypi' THEN lower(trim(regexp_extract(value, '^[^=<>~!]*'))) END AS package
  FROM have WHERE value IS NOT NULL),
asked AS (
  SELECT *, CASE WHEN lib_type = 'maven' AND contains(raw_value, ':') THEN regexp_extract(raw_value, '^(.*):', 1, 's')
                 WHEN lib_type = 'pypi' THEN lower(trim(regexp_extract(raw_value, '^[^=<>~!]*'))) END AS package FROM wanted),
met AS (
  SELECT a.request_id, a.pos, a.target, a.lib_type, a.raw_value, coalesce(list(p.value ORDER BY p.value) FILTER (WHERE p.value IS NOT NULL), []) AS existing
  FROM asked a LEFT JOIN packaged p ON p.cluster_id = a.target AND p.lib_type = a.lib_type AND (p.value = a.raw_value OR p.package = a.package)
  GROUP BY ALL)
SELECT request_id, pos, target AS target_cluster_id, lib_type,
       CASE WHEN list_contains(existing, raw_value) THEN 'installed' WHEN len(existing) > 0 THEN 'conflict' ELSE 'new' END AS state, existing
FROM met
