-- Jobs per UTC day of their first RECEIVED (else first event) and how many
-- reached each status.
WITH j AS (
  SELECT job_id,
         coalesce(min(ts) FILTER (WHERE status = 'RECEIVED'), min(ts)) AS first_ts,
         bool_or(status = 'RECEIVED') AS received, bool_or(status = 'STORED') AS stored,
         bool_or(status = 'VALIDATING') AS validating, bool_or(status = 'READY') AS ready,
         bool_or(status = 'FAILED') AS failed, bool_or(status = 'RUNNING') AS running,
         bool_or(status = 'FINISHED') AS finished
  FROM job_events GROUP BY job_id)
SELECT (timezone('UTC', first_ts))::DATE AS day, count(*) AS jobs,
       count(*) FILTER (WHERE received) AS received, count(*) FILTER (WHERE stored) AS stored,
       count(*) FILTER (WHERE validating) AS validating, count(*) FILTER (WHERE ready) AS ready,
       count(*) FILTER (WHERE failed) AS failed, count(*) FILTER (WHERE running) AS running,
       count(*) FILTER (WHERE finished) AS finished
FROM j GROUP BY 1
