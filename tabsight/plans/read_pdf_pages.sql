-- One row per page of every PDF upload (pages split at form feeds).
SELECT upload_id, generate_subscripts(string_split(decode(content), chr(12)), 1)::INTEGER AS page_no,
       unnest(string_split(decode(content), chr(12))) AS pdf_content
FROM pdf_files
