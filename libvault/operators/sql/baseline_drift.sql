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
  FROM c JOIN f USING (rollout_id) LEFT JOIN poll_baselines b USING (rollout_id))
SELECT c.rollout_id, b.cluster_id, b.baseline, min(c.size) AS min_size, max(c.size) AS max_size,
       min(c.poll_ts) FILTER (WHERE c.size <> b.baseline) AS first_drift_ts
FROM c JOIN poll_baselines b USING (rollout_id) WHERE b.baseline IS NOT NULL
GROUP BY c.rollout_id, b.cluster_id, b.baseline HAVING count(*) FILTER (WHERE c.size <> b.baseline) > 0
