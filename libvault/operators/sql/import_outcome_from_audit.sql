WITH a AS (SELECT DISTINCT ON (unique_identifier) * FROM import_audit),
x AS (SELECT *, regexp_full_match(message, '[0-9]+/[0-9]+ have installed') AS is_i, regexp_full_match(message, '[0-9]+/[0-9]+ have failed') AS is_f,
             TRY_CAST(regexp_extract(message, '^([0-9]+)/', 1) AS BIGINT) AS na, TRY_CAST(regexp_extract(message, '/([0-9]+) ', 1) AS BIGINT) AS nb FROM a)
SELECT load_id, arg_min(source_cluster, record_timestamp) AS source_cluster, arg_min(target_cluster, record_timestamp) AS target_cluster,
       arg_min(import_date, record_timestamp) AS import_date,
       arg_max(na, record_timestamp) FILTER (WHERE is_i) AS installed, arg_max(nb, record_timestamp) FILTER (WHERE is_i) AS installed_of,
       arg_max(na, record_timestamp) FILTER (WHERE is_f) AS failed, arg_max(nb, record_timestamp) FILTER (WHERE is_f) AS failed_of,
       count(*) FILTER (WHERE is_i) AS n_polls, bool_or(message = 'COMPLETED') AS completed, bool_or(message = 'Import Activity Finished') AS finished
FROM x GROUP BY load_id
