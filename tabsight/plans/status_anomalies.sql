-- Lifecycle and delivery anomalies per job, with their counts.
WITH e AS (
  SELECT job_id, status, ts, detail, count(*) AS copies,
         count(*) FILTER (WHERE (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 > 300) AS late
  FROM job_events GROUP BY job_id, status, ts, detail),
f AS (
  SELECT *, min(ts) FILTER (WHERE status = 'FAILED') OVER (PARTITION BY job_id) AS ff,
            min(ts) FILTER (WHERE status = 'READY') OVER (PARTITION BY job_id) AS fr,
            min(ts) FILTER (WHERE status = 'RUNNING') OVER (PARTITION BY job_id) AS fru
  FROM e),
j AS (
  SELECT job_id,
         count(*) FILTER (WHERE status = 'READY' AND ts >= ff) AS failed_then_ready,
         count(*) FILTER (WHERE status = 'RUNNING' AND (fr IS NULL OR fr > ts)) AS running_without_ready,
         count(*) FILTER (WHERE status = 'FINISHED' AND (fru IS NULL OR fru > ts)) AS finished_without_running,
         sum(late) AS late_arrival, sum(copies - 1) AS duplicate_delivery
  FROM f GROUP BY job_id)
SELECT job_id, anomaly, n FROM (
  SELECT job_id, 'failed_then_ready' AS anomaly, failed_then_ready::BIGINT AS n FROM j
  UNION ALL SELECT job_id, 'running_without_ready', running_without_ready::BIGINT FROM j
  UNION ALL SELECT job_id, 'finished_without_running', finished_without_running::BIGINT FROM j
  UNION ALL SELECT job_id, 'late_arrival', late_arrival::BIGINT FROM j
  UNION ALL SELECT job_id, 'duplicate_delivery', duplicate_delivery::BIGINT FROM j)
WHERE n > 0
