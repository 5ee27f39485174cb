-- Seconds from upload to READY/FAILED and from run start to finish per job.
WITH j AS (
  SELECT job_id, min(ts) FILTER (WHERE status = 'RECEIVED') AS rcv,
         min(ts) FILTER (WHERE status IN ('READY', 'FAILED')) AS rdy,
         min(ts) FILTER (WHERE status = 'RUNNING') AS run,
         min(ts) FILTER (WHERE status = 'FINISHED') AS fin
  FROM job_events GROUP BY job_id)
SELECT job_id, (epoch_us(rdy) - epoch_us(rcv)) / 1e6 AS ready_seconds,
       (epoch_us(fin) - epoch_us(run)) / 1e6 AS run_seconds
FROM j WHERE rcv IS NOT NULL
