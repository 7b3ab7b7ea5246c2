WITH e AS (SELECT action, unique_identifier, count(*) AS n_copies, min(load_id) AS load_id, min(record_timestamp) AS record_timestamp,
                  count(DISTINCT hash(unique_identifier, record_timestamp, source_cluster, target_cluster, export_date, path, type, message, load_id, action)) AS v
           FROM export_audit GROUP BY action, unique_identifier HAVING count(*) > 1),
i AS (SELECT action, unique_identifier, count(*) AS n_copies, min(load_id) AS load_id, min(record_timestamp) AS record_timestamp,
             count(DISTINCT hash(unique_identifier, record_timestamp, source_cluster, target_cluster, import_date, path, type, message, load_id, action)) AS v
      FROM import_audit GROUP BY action, unique_identifier HAVING count(*) > 1)
SELECT action, unique_identifier, load_id, record_timestamp, n_copies, v = 1 AS identical FROM e
UNION ALL SELECT action, unique_identifier, load_id, record_timestamp, n_copies, v = 1 FROM i
