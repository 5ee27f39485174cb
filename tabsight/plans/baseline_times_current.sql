-- Each job's latest one-node run with a duration.
SELECT job_name, arg_max(run_id, (started_at, run_id)) AS run_id,
       max(started_at) AS started_at,
       arg_max(seconds, (started_at, run_id)) AS baseline_seconds
FROM job_runs WHERE nodes = 1 AND seconds IS NOT NULL
GROUP BY job_name
