WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY received_at, statuses DESC NULLS LAST) AS rn
                 FROM install_polls WHERE statuses IS NOT NULL) WHERE rn = 1),
c AS (
  SELECT poll_id, rollout_id, cluster_id, poll_ts,
         len(list_filter(statuses, lambda x: lower(x) = 'installed')) AS installed,
         len(list_filter(statuses, lambda x: lower(x) = 'failed')) AS failed,
         len(list_filter(statuses, lambda x: lower(x) = 'pending')) AS pending,
         len(statuses) - len(list_filter(statuses, lambda x: lower(x) IN ('installed', 'failed', 'pending'))) AS other,
         len(statuses) AS size
  FROM d),
f AS (
  SELECT rollout_id, arg_min(size, (poll_ts, poll_id)) AS first_size, arg_min(cluster_id, (poll_ts, poll_id)) AS first_cluster,
         min(poll_ts) AS first_ts FROM c GROUP BY rollout_id),
p AS (
  SELECT c.*, coalesce(b.baseline, f.first_size) AS baseline,
         coalesce(b.baseline, f.first_size) - c.other AS denominator,
         c.installed + c.failed = coalesce(b.baseline, f.first_size) - c.other AS complete
  FROM c JOIN f USING (rollout_id) LEFT JOIN poll_baselines b USING (rollout_id)),
k AS (
  SELECT request_id AS rollout_id, 'restore' AS kind FROM restore_requests
  UNION SELECT DISTINCT request_id, 'manual' FROM manual_specs),
kk AS (SELECT rollout_id, min(kind) AS kind FROM k GROUP BY rollout_id),
g AS (
  SELECT rollout_id, arg_min(cluster_id, (poll_ts, poll_id)) AS cluster_id, min(poll_ts) AS first_poll_ts,
         max(poll_ts) AS last_poll_ts, count(*) AS n_polls,
         min(poll_ts) FILTER (WHERE complete) AS completed_at,
         arg_max(installed, (poll_ts, poll_id)) AS last_installed, arg_max(failed, (poll_ts, poll_id)) AS last_failed,
         arg_max(pending, (poll_ts, poll_id)) AS last_pending, arg_max(other, (poll_ts, poll_id)) AS last_other,
         arg_max(size, (poll_ts, poll_id)) AS last_size, bool_or(size <> baseline) AS size_changed
  FROM p GROUP BY rollout_id)
SELECT g.rollout_id, coalesce(kk.kind, 'unknown') AS kind, cluster_id, first_poll_ts, last_poll_ts, n_polls, completed_at,
       floor((epoch_us(completed_at) - epoch_us(first_poll_ts)) / 1000000)::BIGINT AS seconds_to_complete,
       last_installed, last_failed, last_pending
FROM g LEFT JOIN kk USING (rollout_id)
