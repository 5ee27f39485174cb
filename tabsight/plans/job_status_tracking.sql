-- Each job's current status: greatest ts, then later lifecycle status, then
-- greater detail (NULL lowest); distinct events and the latest arrival.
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
