WITH encoded AS (
    SELECT *, flatten([
        CASE WHEN unicode(c) < 65536 THEN [unicode(c)]
             ELSE [55296 + (unicode(c) - 65536) // 1024, 56320 + (unicode(c) - 65536) % 1024] END
        FOR c IN regexp_extract_all(msg_value, '(?s).')
    ])::BIGINT[] AS code_units
    FROM message_log
    WHERE msg_value IS NOT NULL
), hashed AS (
    SELECT *, list_reduce([0] || code_units, lambda h, u: (31 * h + u) % 4294967296) AS unsigned
    FROM encoded
)
SELECT log_partition, log_offset,
       (((unsigned + 2147483648) % 4294967296 - 2147483648) % 10)::VARCHAR AS out_key, msg_value
FROM hashed
