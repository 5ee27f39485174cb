-- Pages, blank pages, characters and words of every PDF upload.  White
-- space is the Unicode White_Space set.
WITH p AS (
  SELECT upload_id, unnest(string_split(decode(content), chr(12))) AS t FROM pdf_files)
SELECT upload_id, count(*)::INTEGER AS pages,
       count(*) FILTER (WHERE regexp_matches(t, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$'))::INTEGER AS blank_pages,
       sum(length(t))::BIGINT AS chars,
       sum(len(regexp_extract_all(t, '[^\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')))::BIGINT AS words
FROM p GROUP BY upload_id
