-- Registered uploads per file type and how many of their jobs became
-- READY, FAILED, FINISHED, or have neither READY nor FAILED.
WITH u AS (SELECT DISTINCT ON (upload_id) * FROM uploads ORDER BY upload_id),
t AS (SELECT upload_id, job_id,
             CASE WHEN strpos(file_name, '.') > 0
                  THEN lower(string_split(file_name, '.')[-1]) ELSE '' END AS file_type
      FROM u),
j AS (SELECT job_id, bool_or(status = 'READY') AS ready, bool_or(status = 'FAILED') AS failed,
             bool_or(status = 'FINISHED') AS finished
      FROM job_events GROUP BY job_id)
SELECT file_type, count(*) AS uploads,
       count(*) FILTER (WHERE j.ready)::BIGINT AS ready,
       count(*) FILTER (WHERE j.failed)::BIGINT AS failed,
       count(*) FILTER (WHERE j.finished)::BIGINT AS finished,
       count(*) FILTER (WHERE NOT coalesce(j.ready, false) AND NOT coalesce(j.failed, false)) AS no_outcome
FROM t LEFT JOIN j USING (job_id)
GROUP BY file_type
