-- Per base-name document: rows, token occurrences and distinct tokens.
WITH l AS (SELECT regexp_extract(path, '[^/]*$') AS doc, text FROM doc_lines),
tok AS (SELECT doc, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM l),
t AS (SELECT doc, count(*) AS n_tokens, count(DISTINCT word) AS n_words FROM tok GROUP BY doc)
SELECT d.doc, d.n_lines, coalesce(t.n_tokens, 0) AS n_tokens, coalesce(t.n_words, 0) AS n_words
FROM (SELECT doc, count(*) AS n_lines FROM l GROUP BY doc) d LEFT JOIN t USING (doc)
