-- Every token occurrence with its document, the base name of the path.
SELECT regexp_extract(path, '[^/]*$') AS doc, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word
FROM doc_lines
