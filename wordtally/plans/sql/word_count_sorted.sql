-- Word counts numbered by ascending code-point order of the word.
WITH tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines),
wc AS (SELECT word, count(*) AS word_count FROM tok GROUP BY word)
SELECT row_number() OVER (ORDER BY word) AS position, word, word_count FROM wc
