-- Word counts over the highest-version body of each doc_id.
WITH latest AS (SELECT doc_id, body FROM doc_records
                QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) = 1),
tok AS (SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM latest)
SELECT word, count(*) AS word_count FROM tok GROUP BY word
