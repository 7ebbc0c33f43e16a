-- Each word with the sorted distinct doc_ids whose bodies hold it.
WITH tok AS (SELECT doc_id, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM doc_records WHERE doc_id IS NOT NULL)
SELECT word, list(doc_id ORDER BY doc_id) AS doc_ids FROM (SELECT DISTINCT word, doc_id FROM tok) GROUP BY word
