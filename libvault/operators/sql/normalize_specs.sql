WITH s AS (SELECT DISTINCT ON (request_id, pos) * FROM manual_specs),
k AS (SELECT *, lower(regexp_replace(raw_key, '^\s+|\s+$', '', 'g')) AS k FROM s)
SELECT request_id, pos,
       CASE WHEN k IN ('maven', 'pypi', 'cran') THEN k ELSE raw_key END AS spec_type,
       CASE WHEN k = 'maven' THEN json_object('maven', json_object('coordinates', raw_value))::VARCHAR
            WHEN k IN ('pypi', 'cran') THEN json_object(k, json_object('package', raw_value))::VARCHAR
            ELSE json_object(raw_key, raw_value)::VARCHAR END AS spec_json
FROM k
