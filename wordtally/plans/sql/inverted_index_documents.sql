-- Each word with the sorted doc_ids of the documents holding it.
WITH tok AS (SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
SELECT word, list(doc_id ORDER BY doc_id) AS doc_ids FROM (SELECT DISTINCT word, doc_id FROM tok) GROUP BY word
