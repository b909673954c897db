SELECT count(*) AS records, count(reading) AS readings,
       coalesce(sum(reading), 0)::BIGINT AS total, max(reading) AS max_reading
FROM metric_log
