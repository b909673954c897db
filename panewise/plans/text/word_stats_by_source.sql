WITH bodies AS (
    SELECT 'files' AS source, body FROM text_files
    UNION ALL SELECT 'profiles', about FROM member_profiles
    UNION ALL SELECT 'messages', msg_value FROM message_log
), occurrences AS (
    SELECT source, unnest(regexp_extract_all(body, '[a-zA-Z'']+')) AS word FROM bodies
)
SELECT s.source, (SELECT count(body) FROM bodies b WHERE b.source = s.source) AS texts,
       count(word) AS words, count(DISTINCT word) AS distinct_words,
       coalesce(max(length(word)), 0)::INT AS longest_word
FROM (VALUES ('files'), ('profiles'), ('messages')) s(source)
LEFT JOIN occurrences o ON o.source = s.source
GROUP BY s.source
