-- Word statistics over each path's current version (latest modified_at, then file_id).
WITH v AS (SELECT path, file_id, max(modified_at) AS m FROM doc_lines GROUP BY path, file_id),
cur AS (SELECT path, arg_max(file_id, (m, file_id)) AS file_id FROM v GROUP BY path),
l AS (SELECT DISTINCT ON (d.file_id, d.line_no) d.path, d.text FROM doc_lines d JOIN cur USING (path, file_id)),
tok AS (SELECT regexp_extract(path, '[^/]*$') AS doc, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM l)
SELECT word, count(*) AS word_count, count(DISTINCT doc) AS doc_count FROM tok GROUP BY word
