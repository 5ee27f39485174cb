-- Failed jobs: first failure, its error, the stored file type and whether a
-- READY came at or after the failure.
WITH f AS (
  SELECT job_id, min(ts) AS failed_at FROM job_events WHERE status = 'FAILED' GROUP BY job_id),
err AS (
  SELECT e.job_id, min(json_extract_string(try_cast(e.detail AS JSON), '$.error')) AS error
  FROM job_events e JOIN f ON e.job_id = f.job_id AND e.ts = f.failed_at AND e.status = 'FAILED'
  GROUP BY e.job_id),
st AS (
  SELECT job_id, arg_min(json_extract_string(try_cast(detail AS JSON), '$.file_type'),
                         (ts, json_extract_string(try_cast(detail AS JSON), '$.file_type') IS NULL,
                          json_extract_string(try_cast(detail AS JSON), '$.file_type'))) AS file_type
  FROM job_events WHERE status = 'STORED' GROUP BY job_id),
rd AS (SELECT job_id, max(ts) AS last_ready FROM job_events WHERE status = 'READY' GROUP BY job_id)
SELECT f.job_id, f.failed_at, err.error, st.file_type,
       coalesce(rd.last_ready >= f.failed_at, false) AS recovered
FROM f LEFT JOIN err USING (job_id) LEFT JOIN st USING (job_id) LEFT JOIN rd USING (job_id)
