-- Runs of consecutive samples above the threshold lasting at least the hold time.
WITH s AS (
  SELECT m.*, r.alert, r.threshold, r.hold_seconds
  FROM metric_samples m JOIN alert_rules r ON r.metric = m.metric WHERE m.sample_value IS NOT NULL
), o AS (
  SELECT *, sum(CASE WHEN sample_value > threshold THEN 0 ELSE 1 END)
              OVER (PARTITION BY alert, metric, instance, topic_partition ORDER BY ts, sample_value
                    ROWS UNBOUNDED PRECEDING) AS run
  FROM s
)
SELECT alert, metric, instance, topic_partition, min(ts) AS run_start, max(ts) AS run_end,
       count(*)::BIGINT AS samples, max(sample_value) AS peak
FROM o WHERE sample_value > threshold
GROUP BY alert, metric, instance, topic_partition, run
HAVING epoch_us(max(ts)) - epoch_us(min(ts)) >= max(hold_seconds)::BIGINT * 1000000
