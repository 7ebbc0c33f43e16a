-- The 100 words in the most doc_ids, ties broken by word.
WITH tok AS (SELECT doc_id, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM doc_records WHERE doc_id IS NOT NULL),
df AS (SELECT word, count(DISTINCT doc_id) AS doc_count FROM tok GROUP BY word)
SELECT word, doc_count FROM df ORDER BY doc_count DESC, word LIMIT 100
