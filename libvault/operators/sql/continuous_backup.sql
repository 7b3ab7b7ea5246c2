WITH readable AS (
  SELECT cluster_id, fetched_at, fetch_id, CASE WHEN json_valid(payload) THEN payload END AS payload FROM library_status_docs),
snapshot AS (
  SELECT * FROM (
    SELECT cluster_id, fetched_at::DATE AS snapshot_date, fetch_id, payload,
           json_array_length(payload, '$.library_statuses')::BIGINT AS n_libraries,
           row_number() OVER (PARTITION BY cluster_id, fetched_at::DATE ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM readable WHERE json_type(payload, '$.library_statuses') = 'ARRAY'
      AND json_array_length(payload, '$.library_statuses') > 0) WHERE rn = 1),
entry AS (
  SELECT cluster_id, snapshot_date, json_extract(payload, '$.library_statuses[' || pos || ']') AS el
  FROM (SELECT *, unnest(generate_series(0, n_libraries - 1)) AS pos FROM snapshot)),
library AS (
  SELECT cluster_id, snapshot_date, lower(json_extract_string(el, '$.status')) AS status,
         json_extract(json_extract(el, '$.library'), '$.*')[1] AS val
  FROM entry WHERE json_type(el, '$.library') = 'OBJECT'),
file AS (
  SELECT DISTINCT cluster_id, snapshot_date, json_extract_string(val, '$') AS src
  FROM library WHERE json_type(val) = 'VARCHAR' AND status IS DISTINCT FROM 'failed'
    AND regexp_matches(json_extract_string(val, '$'), '^(dbfs|abfss|s3)')),
counted AS (
  SELECT cluster_id, snapshot_date, count(*) AS n_files, count(*) FILTER (WHERE snapshot_date = first_date) AS n_new_files
  FROM (SELECT *, min(snapshot_date) OVER (PARTITION BY cluster_id, src) AS first_date FROM file)
  GROUP BY cluster_id, snapshot_date)
SELECT s.cluster_id, s.snapshot_date, s.fetch_id, s.n_libraries,
       coalesce(c.n_files, 0) AS n_files, coalesce(c.n_new_files, 0) AS n_new_files
FROM snapshot s LEFT JOIN counted c USING (cluster_id, snapshot_date)
