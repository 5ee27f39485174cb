-- Groups of uploads with identical content: the line sequence of a text
-- upload, the bytes of a PDF upload.
WITH l AS (SELECT DISTINCT ON (upload_id, line_no) upload_id, line_no, line
           FROM upload_lines ORDER BY upload_id, line_no),
t AS (SELECT upload_id, 'text' AS kind, count(*) AS size,
             list(line ORDER BY line_no) AS body FROM l GROUP BY upload_id),
g AS (
  SELECT list_sort(list(upload_id)) AS upload_ids, count(*) AS n_uploads, any_value(size) AS size
  FROM t GROUP BY kind, size, body
  UNION ALL
  SELECT list_sort(list(upload_id)), count(*), any_value(octet_length(content))
  FROM pdf_files GROUP BY content)
SELECT upload_ids, n_uploads, size::BIGINT AS size FROM g WHERE n_uploads >= 2
