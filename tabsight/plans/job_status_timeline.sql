-- Each job's distinct events numbered in ts order, ties by lifecycle order,
-- then by detail (NULL first).
WITH e AS (SELECT DISTINCT job_id, status, ts, detail FROM job_events)
SELECT job_id,
       row_number() OVER (PARTITION BY job_id ORDER BY ts,
         list_position(['RECEIVED', 'STORED', 'VALIDATING', 'FAILED', 'READY', 'RUNNING', 'FINISHED'], status),
         detail NULLS FIRST)::INTEGER AS seq,
       status, ts, detail
FROM e
