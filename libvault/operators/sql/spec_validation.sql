WITH s AS (SELECT DISTINCT ON (request_id, pos) * FROM manual_specs),
k AS (SELECT *, lower(regexp_replace(raw_key, '^\s+|\s+$', '', 'g')) AS k FROM s),
x AS (SELECT request_id, pos, raw_key, raw_value,
  CASE WHEN k = '' THEN 'empty_key'
       WHEN k NOT IN ('jar', 'whl', 'egg', 'requirements', 'maven', 'pypi', 'cran') THEN 'unknown_type'
       WHEN raw_value IS NULL OR regexp_replace(raw_value, '^\s+|\s+$', '', 'g') = '' THEN 'null_value'
       WHEN k = 'maven' AND (len(string_split(raw_value, ':')) < 3 OR list_contains(string_split(raw_value, ':'), '')) THEN 'bad_coordinates'
       WHEN k IN ('jar', 'whl', 'egg', 'requirements') AND NOT contains(raw_value, ':') AND NOT starts_with(raw_value, '/') THEN 'not_a_uri' END AS problem
  FROM k)
SELECT * FROM x WHERE problem IS NOT NULL
