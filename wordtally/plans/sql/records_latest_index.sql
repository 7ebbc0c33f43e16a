-- Each word of the highest-version bodies with its sorted doc_ids.
WITH latest AS (SELECT doc_id, body FROM doc_records
                QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) = 1),
tok AS (SELECT doc_id, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM latest)
SELECT word, list(doc_id ORDER BY doc_id) AS doc_ids FROM (SELECT DISTINCT word, doc_id FROM tok) GROUP BY word
