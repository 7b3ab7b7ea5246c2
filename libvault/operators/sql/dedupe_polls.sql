WITH o AS (SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY received_at, statuses DESC NULLS LAST) AS rk FROM install_polls)
SELECT poll_id, any_value(rollout_id) FILTER (WHERE rk = 1) AS rollout_id, any_value(cluster_id) FILTER (WHERE rk = 1) AS cluster_id,
       any_value(poll_ts) FILTER (WHERE rk = 1) AS poll_ts, list(statuses) FILTER (WHERE rk = 1)[1] AS statuses,
       min(received_at) AS first_received_at, count(*) AS n_copies
FROM o GROUP BY poll_id
