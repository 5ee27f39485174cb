-- Jobs whose current status is RUNNING, set more than an hour before the
-- newest ts of the log.
WITH cur AS (
WITH e AS (
  SELECT job_id, status, ts, detail, max(arrived_at) AS arrived_at,
         list_position(['RECEIVED', 'STORED', 'VALIDATING', 'FAILED', 'READY', 'RUNNING', 'FINISHED'], status) AS r
  FROM job_events GROUP BY job_id, status, ts, detail),
o AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ts DESC, r DESC, detail DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY job_id) AS events,
         max(arrived_at) OVER (PARTITION BY job_id) AS last_arrived_at
  FROM e)
SELECT job_id, status, ts, detail, events, last_arrived_at FROM o WHERE rn = 1
), newest AS (SELECT max(ts) AS t FROM job_events)
SELECT job_id, ts AS running_since, json_extract_string(try_cast(detail AS JSON), '$.job') AS job,
       (epoch_us(newest.t) - epoch_us(ts)) / 1e6 AS waited_seconds
FROM cur, newest
WHERE status = 'RUNNING' AND (epoch_us(newest.t) - epoch_us(ts)) / 1e6 > 3600
