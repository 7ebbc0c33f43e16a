-- The first 10000 words by document count with their rank.
WITH tok AS (SELECT regexp_extract(path, '[^/]*$') AS doc, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines),
df AS (SELECT word, count(DISTINCT doc) AS doc_count FROM tok GROUP BY word)
SELECT word, doc_count, row_number() OVER (ORDER BY doc_count DESC, word) AS rank
FROM df ORDER BY doc_count DESC, word LIMIT 10000
