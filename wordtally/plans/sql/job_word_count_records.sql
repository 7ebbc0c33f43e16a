-- Occurrences of each token over all bodies of doc_records.
WITH tok AS (SELECT unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM doc_records)
SELECT word, count(*) AS word_count FROM tok GROUP BY word
