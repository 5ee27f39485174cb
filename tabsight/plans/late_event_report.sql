-- Status records that reached the log more than five minutes late, per UTC
-- day of ts and status, with the worst delay.
SELECT (timezone('UTC', ts))::DATE AS day, status, count(*) AS late_rows,
       max((epoch_us(arrived_at) - epoch_us(ts)) / 1e6) AS max_delay_seconds
FROM job_events
WHERE (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 > 300
GROUP BY 1, 2
