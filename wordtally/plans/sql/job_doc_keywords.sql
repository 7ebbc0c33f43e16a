-- Per newest document version, the ten repeated words with the highest tf * ln(N / df).
WITH latest AS (SELECT doc_id, body FROM doc_records
                QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY version DESC) = 1),
tok AS (SELECT doc_id, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM latest),
tf AS (SELECT doc_id, word, count(*) AS n FROM tok GROUP BY ALL),
df AS (SELECT word, count(*) AS d FROM tf GROUP BY word),
s AS (SELECT doc_id, word, round(n * ln((SELECT count(DISTINCT doc_id) FROM tf) / d), 6) AS score FROM tf JOIN df USING (word) WHERE n >= 2)
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rank, word, score FROM s QUALIFY rank <= 10
