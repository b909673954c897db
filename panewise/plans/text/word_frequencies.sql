SELECT word, count(*) AS occurrences, count(DISTINCT file_id) AS files
FROM (SELECT file_id, unnest(regexp_extract_all(body, '[a-zA-Z'']+')) AS word FROM text_files)
GROUP BY word
