-- Distinct doc_ids whose bodies hold each word.
WITH tok AS (SELECT doc_id, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM doc_records WHERE doc_id IS NOT NULL)
SELECT word, count(DISTINCT doc_id) AS doc_count FROM tok GROUP BY word
