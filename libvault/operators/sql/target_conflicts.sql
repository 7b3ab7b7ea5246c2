WITH m AS (SELECT request_id, min(submitted_at) AS t, arg_min(target_cluster, pos) AS target_cluster FROM manual_specs GROUP BY request_id),
r AS (SELECT request_id, target_cluster, CAST(requested_at AS DATE) AS day, 1 AS is_restore FROM restore_requests
      UNION ALL SELECT request_id, target_cluster, CAST(t AS DATE), 0 FROM m)
SELECT target_cluster, day, count(*) AS n_requests, sum(is_restore)::BIGINT AS n_restore, count(*) - sum(is_restore)::BIGINT AS n_manual,
       list_sort(list(request_id)) AS request_ids
FROM r GROUP BY target_cluster, day HAVING count(*) >= 2
