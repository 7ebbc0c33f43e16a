-- Word counts over distinct (file_id, line_no) lines.
WITH l AS (SELECT DISTINCT ON (file_id, line_no) text FROM doc_lines),
tok AS (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM l)
SELECT word, count(*) AS word_count FROM tok GROUP BY word
