-- Each word with its sorted distinct base-name documents.
WITH tok AS (SELECT regexp_extract(path, '[^/]*$') AS doc, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines)
SELECT word, list(doc ORDER BY doc) AS docs FROM (SELECT DISTINCT word, doc FROM tok) GROUP BY word
