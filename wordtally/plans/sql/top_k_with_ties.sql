-- Every word whose document count is at least the 100th word's.
WITH tok AS (SELECT regexp_extract(path, '[^/]*$') AS doc, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines),
df AS (SELECT word, count(DISTINCT doc) AS doc_count FROM tok GROUP BY word),
top AS (SELECT doc_count FROM df ORDER BY doc_count DESC, word LIMIT 100)
SELECT word, doc_count FROM df WHERE doc_count >= (SELECT min(doc_count) FROM top)
