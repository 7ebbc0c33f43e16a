-- The top 100 by document count numbered lowest count first.
WITH tok AS (SELECT regexp_extract(path, '[^/]*$') AS doc, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines),
df AS (SELECT word, count(DISTINCT doc) AS doc_count FROM tok GROUP BY word),
top AS (SELECT word, doc_count FROM df ORDER BY doc_count DESC, word LIMIT 100)
SELECT row_number() OVER (ORDER BY doc_count, word) AS line_no, word, doc_count FROM top
