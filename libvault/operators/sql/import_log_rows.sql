WITH a AS (SELECT DISTINCT ON (unique_identifier) * FROM import_audit),
r AS (SELECT *, string_split(message, 'IMPORT_LOCATION')[2] AS r FROM a)
SELECT unique_identifier,
       CASE WHEN contains(message, 'IMPORT_LOCATION') THEN regexp_replace(replace(string_split(r, '->')[1], ':', ''), '^\s+|\s+$', '', 'g') END AS type,
       CASE WHEN contains(message, 'IMPORT_LOCATION') AND contains(r, '->') THEN regexp_replace(replace(string_split(r, '->')[2], ':', ''), '^\s+|\s+$', '', 'g') END AS path,
       regexp_replace(message, '\s+$', '') AS message
FROM r
