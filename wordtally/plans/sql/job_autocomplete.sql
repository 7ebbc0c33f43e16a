-- Every prefix of every word, kept if two words share it, with its ten words in the most documents.
WITH tok AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS doc,
                    unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines),
df AS (SELECT word, count(*) AS doc_count FROM tok GROUP BY word),
pre AS (SELECT word, doc_count, left(word, n) AS prefix FROM df, range(1, 20000) r(n) WHERE n <= length(word))
SELECT prefix, row_number() OVER w AS rank, word, doc_count FROM pre
WINDOW w AS (PARTITION BY prefix ORDER BY doc_count DESC, word)
QUALIFY row_number() OVER w <= 10 AND count(*) OVER (PARTITION BY prefix) > 1
