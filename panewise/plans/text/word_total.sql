SELECT count(*) AS words
FROM (SELECT unnest(regexp_split_to_array(body, '[^a-zA-Z'']+')) AS word FROM text_files)
WHERE word <> ''
