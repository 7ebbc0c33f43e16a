-- Words found in only one of a document version and the next lower one.
WITH v AS (SELECT DISTINCT ON (doc_id, version) doc_id, version, list_distinct(coalesce(regexp_extract_all(body, '[^ \t\n\r\f]+'), [])) AS w FROM doc_records),
p AS (SELECT doc_id, version, w, coalesce(lag(w) OVER (PARTITION BY doc_id ORDER BY version), []) AS old FROM v)
SELECT doc_id, version, unnest(list_filter(w, lambda x: NOT list_contains(old, x))) AS word, 'added' AS change FROM p
UNION ALL
SELECT doc_id, version, unnest(list_filter(old, lambda x: NOT list_contains(w, x))), 'removed' FROM p
