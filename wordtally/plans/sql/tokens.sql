-- Every token occurrence of every line of doc_lines.
SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines
