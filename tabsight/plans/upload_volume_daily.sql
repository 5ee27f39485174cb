-- Uploads, declared bytes and distinct names per UTC day and file type.
WITH u AS (SELECT DISTINCT ON (upload_id) * FROM uploads ORDER BY upload_id),
t AS (
  SELECT *, replace(replace(file_name, '/', ''), '\', '') AS safe_name,
         CASE WHEN strpos(file_name, '.') > 0
              THEN lower(string_split(file_name, '.')[-1]) ELSE '' END AS file_type
  FROM u)
SELECT (timezone('UTC', uploaded_at))::DATE AS day, file_type, count(*) AS uploads,
       sum(size_bytes)::BIGINT AS declared_bytes, count(DISTINCT safe_name) AS distinct_names
FROM t GROUP BY 1, 2
