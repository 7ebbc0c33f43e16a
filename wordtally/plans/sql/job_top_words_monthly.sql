-- Each month's top 100 words and those of the month before, with both ranks.
WITH tok AS (SELECT date_trunc('month', modified_at AT TIME ZONE 'UTC')::DATE AS month, regexp_extract(path, '[^/]*$') AS doc,
                    unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM doc_lines),
f AS (SELECT month, word, count(DISTINCT doc) AS doc_count FROM tok GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY doc_count DESC, word) AS rank FROM f QUALIFY rank <= 100),
keys AS (SELECT month, word FROM top UNION SELECT (month + INTERVAL 1 MONTH)::DATE, word FROM top)
SELECT k.month, k.word, coalesce(f.doc_count, 0) AS doc_count, a.rank, b.rank AS previous_rank
FROM keys k LEFT JOIN f USING (month, word) LEFT JOIN top a USING (month, word)
LEFT JOIN top b ON b.word = k.word AND (b.month + INTERVAL 1 MONTH)::DATE = k.month
WHERE k.month IN (SELECT month FROM f)
