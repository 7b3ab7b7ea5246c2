WITH rebuilt AS (
  SELECT load_id, regexp_replace(CASE outcome
           WHEN 'copied' THEN cluster_name || ' : LIBRARY_EXPORT : Library Exported to -> ' || dst
           WHEN 'failed' THEN cluster_name || ' : LIBRARY_EXPORT : Library Export Failed becuase of -> ' || coalesce(error, '')
         END, '\s+$', '') AS message FROM copy_outcomes WHERE outcome IN ('copied', 'failed')),
logged AS (
  SELECT load_id, regexp_replace(message, '\s+$', '') AS message FROM (
    SELECT DISTINCT ON (unique_identifier) * FROM copy_audit WHERE contains(message, ' : LIBRARY_EXPORT : '))),
both_sides AS (
  SELECT load_id, message, sum(r) AS n_rebuilt, sum(l) AS n_logged FROM (
    SELECT load_id, message, 1 AS r, 0 AS l FROM rebuilt UNION ALL SELECT load_id, message, 0, 1 FROM logged)
  GROUP BY load_id, message)
SELECT load_id, message, trim(split_part(message, ':', 1)) AS source_cluster, split_part(message, '->', 2) AS path,
       n_rebuilt::BIGINT AS n_rebuilt, n_logged::BIGINT AS n_logged,
       CASE WHEN n_rebuilt = n_logged THEN 'match' WHEN n_rebuilt > n_logged THEN 'missing' ELSE 'extra' END AS state
FROM both_sides
