-- Files uploaded more than once, by cleaned name and declared size.
WITH u AS (SELECT DISTINCT ON (upload_id) * FROM uploads ORDER BY upload_id),
t AS (
  SELECT *, replace(replace(file_name, '/', ''), '\', '') AS safe_name,
         CASE WHEN strpos(file_name, '.') > 0
              THEN lower(string_split(file_name, '.')[-1]) ELSE '' END AS file_type
  FROM u)
SELECT safe_name, size_bytes, count(*) AS copies,
       arg_min(upload_id, (uploaded_at, upload_id)) AS first_upload_id,
       min(uploaded_at) AS first_at, max(uploaded_at) AS last_at
FROM t GROUP BY safe_name, size_bytes HAVING count(*) >= 2
