-- The 100 words in the most base-name documents, ties broken by word.
WITH tok AS (SELECT regexp_extract(path, '[^/]*$') AS doc, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines),
df AS (SELECT word, count(DISTINCT doc) AS doc_count FROM tok GROUP BY word)
SELECT word, doc_count FROM df ORDER BY doc_count DESC, word LIMIT 100
