-- Token occurrences per source value; null is one group.
WITH tok AS (SELECT source, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
SELECT source, count(*) AS n_tokens FROM tok GROUP BY source
