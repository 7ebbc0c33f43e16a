-- Occurrences of each word within each base-name document.
WITH tok AS (SELECT regexp_extract(path, '[^/]*$') AS doc, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines)
SELECT doc, word, count(*) AS n FROM tok GROUP BY doc, word
