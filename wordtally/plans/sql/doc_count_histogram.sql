-- Number of words per document count.
WITH tok AS (SELECT regexp_extract(path, '[^/]*$') AS doc, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines),
df AS (SELECT word, count(DISTINCT doc) AS doc_count FROM tok GROUP BY word)
SELECT doc_count, count(*) AS n_words FROM df GROUP BY doc_count
