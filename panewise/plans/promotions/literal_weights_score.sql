SELECT member_id, count(*) AS actions, sum(weight)::BIGINT AS score
FROM action_log
JOIN (VALUES ('click', 1), ('like', 2), ('share', 5), ('hide', -3)) w(kind, weight) USING (kind)
GROUP BY member_id
