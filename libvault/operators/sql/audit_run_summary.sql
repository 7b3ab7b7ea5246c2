WITH a AS (SELECT action, load_id, unique_identifier, source_cluster, target_cluster, record_timestamp, message FROM export_audit
           UNION ALL SELECT action, load_id, unique_identifier, source_cluster, target_cluster, record_timestamp, message FROM import_audit),
u AS (SELECT action, load_id, unique_identifier, count(*) AS copies, any_value(source_cluster) AS source_cluster,
             any_value(target_cluster) AS target_cluster, any_value(record_timestamp) AS record_timestamp, any_value(message) AS message
      FROM a GROUP BY action, load_id, unique_identifier)
SELECT action, load_id, count(*) AS n_rows, sum(copies) - count(*) AS n_repeated, min(record_timestamp) AS first_ts, max(record_timestamp) AS last_ts,
       count(DISTINCT CASE WHEN action = 'EXPORT' THEN source_cluster ELSE target_cluster END) AS n_clusters,
       count(*) FILTER (WHERE contains(message, 'Library Exported to')) AS n_copied,
       count(*) FILTER (WHERE contains(message, 'Library Export Failed')) AS n_copy_failed,
       count(*) FILTER (WHERE contains(message, 'Export of Jar Failed')) AS n_status_failed,
       count(*) FILTER (WHERE contains(message, 'IMPORT_LOCATION')) AS n_locations,
       bool_or(message IN ('Export of Libraries Finished', 'Import Activity Finished')) AS finished
FROM u GROUP BY action, load_id
