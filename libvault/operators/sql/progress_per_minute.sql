WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY received_at, statuses DESC NULLS LAST) AS rn FROM install_polls) WHERE rn = 1)
SELECT cluster_id, time_bucket(INTERVAL 1 MINUTE, poll_ts) AS window_start, count(*) AS n_polls, count(DISTINCT rollout_id) AS n_rollouts,
       sum(len(list_filter(coalesce(statuses, []), lambda x: lower(x) = 'installed'))) AS installed,
       sum(len(list_filter(coalesce(statuses, []), lambda x: lower(x) = 'failed'))) AS failed,
       sum(len(list_filter(coalesce(statuses, []), lambda x: lower(x) = 'pending'))) AS pending
FROM d GROUP BY ALL
