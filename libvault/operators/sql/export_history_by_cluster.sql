WITH a AS (SELECT DISTINCT ON (unique_identifier) * FROM export_audit),
s AS (SELECT left(message, length(message) - 30) AS cluster_name, load_id, export_date FROM a WHERE ends_with(message, ' : Export of Libraries Started')),
r AS (SELECT cluster_name, count(DISTINCT load_id) AS n_runs, min(export_date) AS first_export_date, max(export_date) AS last_export_date,
             max(load_id) AS last_load_id FROM s GROUP BY cluster_name)
SELECT r.*,
  (SELECT count(*) FROM a WHERE a.load_id = r.last_load_id AND starts_with(a.message, r.cluster_name || ' : LIBRARY_EXPORT : Library Exported to')) AS last_copied,
  (SELECT count(*) FROM a WHERE a.load_id = r.last_load_id AND starts_with(a.message, r.cluster_name || ' : LIBRARY_EXPORT : Library Export Failed')) AS last_failed
FROM r
