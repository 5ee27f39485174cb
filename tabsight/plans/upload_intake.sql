-- Every upload once: cleaned name, file type, acceptance and stored path.
WITH u AS (SELECT DISTINCT ON (upload_id) * FROM uploads ORDER BY upload_id),
t AS (
  SELECT *, replace(replace(file_name, '/', ''), '\', '') AS safe_name,
         CASE WHEN strpos(file_name, '.') > 0
              THEN lower(string_split(file_name, '.')[-1]) ELSE '' END AS file_type
  FROM u)
SELECT upload_id, job_id, safe_name, file_type,
       file_type IN ('csv', 'json', 'txt', 'pdf') AS accepted,
       'uploads/' || job_id || '_' || safe_name AS stored_path,
       uploaded_at, nodes_setting
FROM t
