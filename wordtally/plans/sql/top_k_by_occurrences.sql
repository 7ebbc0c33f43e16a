-- The 100 most frequent words by occurrences, ties broken by word.
WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines),
wc AS (SELECT word, count(*) AS word_count FROM tok GROUP BY word)
SELECT word, word_count FROM wc ORDER BY word_count DESC, word LIMIT 100
