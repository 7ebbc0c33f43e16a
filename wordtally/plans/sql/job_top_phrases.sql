-- The 100 two-word phrases within a line that occur in the most base names.
WITH l AS (SELECT regexp_extract(path, '[^/]*$') AS doc, regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM doc_lines),
p AS (SELECT doc, unnest(list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS phrase FROM l),
f AS (SELECT phrase, count(DISTINCT doc) AS doc_count FROM p GROUP BY phrase)
SELECT phrase, doc_count, row_number() OVER (ORDER BY doc_count DESC, phrase) AS rank FROM f QUALIFY rank <= 100
