-- Occurrences of each token over all lines.
WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines)
SELECT word, count(*) AS word_count FROM tok GROUP BY word
