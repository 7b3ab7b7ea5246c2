WITH a AS (SELECT DISTINCT ON (unique_identifier) * FROM export_audit WHERE contains(message, ' : LIBRARY_EXPORT : Library Exported to -> ')),
d AS (SELECT load_id, regexp_replace(substr(message, strpos(message, '->') + 2), '^\s+|\s+$', '', 'g') AS dst FROM a),
g AS (SELECT load_id, dst, count(*) AS n_messages FROM d GROUP BY load_id, dst)
SELECT g.load_id, g.dst, g.n_messages, s.uri IS NOT NULL AS in_storage, s.size_bytes FROM g LEFT JOIN storage_objects s ON s.uri = g.dst
