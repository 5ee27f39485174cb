-- Speedup and efficiency of every run against the latest earlier one-node
-- run of the same job on the same dataset (ordered by started_at, then run_id).
WITH b AS (
  SELECT *, last_value(CASE WHEN nodes = 1 AND seconds IS NOT NULL THEN seconds END IGNORE NULLS)
              OVER (PARTITION BY job_name, upload_id ORDER BY started_at, run_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS base
  FROM job_runs),
s AS (
  SELECT run_id, job_name, upload_id, nodes, seconds,
         CASE WHEN seconds IS NULL THEN 0.0 WHEN nodes = 1 THEN 1.0
              WHEN base IS NULL OR base = 0 OR seconds <= 0 THEN 0.0
              ELSE base / seconds END AS speedup
  FROM b)
SELECT run_id, job_name, upload_id, nodes, seconds, speedup,
       CASE WHEN seconds IS NULL THEN 0.0 WHEN nodes = 1 THEN 1.0
            WHEN speedup = 0 THEN 0.0 ELSE speedup / nodes END AS efficiency
FROM s
