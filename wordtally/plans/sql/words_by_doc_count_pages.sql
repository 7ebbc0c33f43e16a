-- Every word by document count, in pages of at most 10000 words in code-point order.
WITH tok AS (SELECT regexp_extract(path, '[^/]*$') AS doc, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines),
df AS (SELECT word, count(DISTINCT doc) AS doc_count FROM tok GROUP BY word),
n AS (SELECT doc_count, word, row_number() OVER (PARTITION BY doc_count ORDER BY word) - 1 AS i FROM df)
SELECT doc_count, i // 10000 AS page, list(word ORDER BY word) AS words FROM n GROUP BY doc_count, i // 10000
