-- The ten documents with the highest BM25 score for each benchmark text.
WITH tok AS (SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents),
tf AS (SELECT doc_id, word, count(*) AS n FROM tok GROUP BY ALL),
len AS (SELECT doc_id, sum(n) AS l FROM tf GROUP BY doc_id),
c AS (SELECT count(*) AS docs, avg(l) AS mean FROM len),
df AS (SELECT word, count(*) AS d FROM tf GROUP BY word),
q AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM benchmark),
s AS (SELECT item_id, doc_id, round(sum(ln(1 + (docs - d + 0.5) / (d + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * l / mean))), 6) AS score
      FROM q JOIN tf USING (word) JOIN df USING (word) JOIN len USING (doc_id), c GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score FROM s QUALIFY rank <= 10
