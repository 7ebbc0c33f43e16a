-- Lines, documents, token occurrences, vocabulary and word-document pairs.
WITH tok AS (SELECT regexp_extract(path, '[^/]*$') AS doc, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines)
SELECT (SELECT count(*) FROM doc_lines) AS n_lines,
       (SELECT count(DISTINCT regexp_extract(path, '[^/]*$')) FROM doc_lines) AS n_documents,
       (SELECT count(*) FROM tok) AS n_tokens,
       (SELECT count(DISTINCT word) FROM tok) AS n_words,
       (SELECT count(*) FROM (SELECT DISTINCT word, doc FROM tok)) AS n_pairs
