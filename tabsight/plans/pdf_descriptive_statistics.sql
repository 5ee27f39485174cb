-- The statistics job on every PDF upload's one-column page table.
WITH p AS (
  SELECT upload_id, unnest(string_split(decode(content), chr(12))) AS t FROM pdf_files)
SELECT upload_id, count(*) AS rows, 0.0 AS null_pct, count(t) AS count,
       min(t) AS min_text, max(t) AS max_text, avg(try_cast(t AS DOUBLE)) AS mean_value
FROM p GROUP BY upload_id
