-- The 100 words in the most documents, numbered lowest count first.
WITH tok AS (SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents),
df AS (SELECT word, count(DISTINCT doc_id) AS doc_count FROM tok GROUP BY word),
top AS (SELECT word, doc_count FROM df ORDER BY doc_count DESC, word LIMIT 100)
SELECT row_number() OVER (ORDER BY doc_count, word) AS line_no, word, doc_count FROM top
