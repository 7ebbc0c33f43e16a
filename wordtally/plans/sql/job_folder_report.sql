-- The current file of each path, counted in every folder above it.
WITH cur AS (SELECT path, arg_max(file_id, (modified_at, file_id)) AS file_id FROM doc_lines GROUP BY path),
lines AS (SELECT DISTINCT path, line_no, text FROM doc_lines JOIN cur USING (path, file_id)),
dirs AS (SELECT path, unnest(list_transform(range(0, len(string_split(path, '/'))),
                lambda n: array_to_string(string_split(path, '/')[1:n], '/'))) AS folder FROM cur),
tok AS (SELECT path, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM lines),
per AS (SELECT folder, word, count(*) AS n, count(DISTINCT path) AS files FROM tok JOIN dirs USING (path)
        GROUP BY folder, word),
top AS (SELECT folder, sum(n)::BIGINT AS n, count(*) AS words, arg_min(word, (-files, word)) AS top_word,
               max(files) AS files FROM per GROUP BY folder)
SELECT folder, count(*) AS file_count, coalesce(any_value(n), 0) AS word_count,
       coalesce(any_value(words), 0) AS distinct_words, any_value(top_word) AS top_word,
       coalesce(any_value(files), 0) AS top_word_files
FROM dirs LEFT JOIN top USING (folder) GROUP BY folder
