-- Per lang value as written (null is one group), the 100 words in the most doc_ids.
WITH tok AS (SELECT lang, doc_id, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM doc_records WHERE doc_id IS NOT NULL),
df AS (SELECT lang, word, count(DISTINCT doc_id) AS doc_count FROM tok GROUP BY lang, word),
r AS (SELECT lang, word, doc_count, row_number() OVER (PARTITION BY lang ORDER BY doc_count DESC, word) AS rank FROM df)
SELECT lang, word, doc_count, rank FROM r WHERE rank <= 100
