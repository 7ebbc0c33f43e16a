-- Occurrences of each token over the documents table.
WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
SELECT word, count(*) AS word_count FROM tok GROUP BY word
