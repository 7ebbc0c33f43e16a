-- Distinct base-name documents holding each word.
WITH tok AS (SELECT regexp_extract(path, '[^/]*$') AS doc, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines)
SELECT word, count(DISTINCT doc) AS doc_count FROM tok GROUP BY word
