-- Every token of every body with its document id.
SELECT doc_id, unnest(regexp_extract_all(body, '[^ \t\n\r\f]+')) AS word FROM doc_records
