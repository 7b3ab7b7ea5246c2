WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY received_at, statuses DESC NULLS LAST) AS rk FROM install_polls) WHERE rk = 1)
SELECT cluster_id, count(*) AS n_polls, count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(poll_ts) > 600000000) AS n_late,
       floor(max(epoch_us(received_at) - epoch_us(poll_ts)) / 1000000)::BIGINT AS max_delay_seconds,
       (count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(poll_ts) > 600000000))::DOUBLE / count(*) AS late_share
FROM d GROUP BY cluster_id
