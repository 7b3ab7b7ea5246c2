WITH a AS (SELECT DISTINCT ON (unique_identifier) * FROM export_audit)
SELECT unique_identifier,
       CASE WHEN contains(message, ':') THEN regexp_replace(split_part(message, ':', 1), '^\s+|\s+$', '', 'g') END AS source_cluster,
       CASE WHEN contains(message, '->') THEN string_split(message, '->')[2] END AS path,
       CASE WHEN contains(message, '->') THEN CASE WHEN contains(message, 'JSON_EXPORT') THEN 'JSON' WHEN contains(message, 'LIBRARY_EXPORT') THEN 'LIBRARY' END END AS type,
       regexp_replace(message, '\s+$', '') AS message
FROM a
