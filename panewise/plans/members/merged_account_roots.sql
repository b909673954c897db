WITH RECURSIVE chains AS (
    SELECT member_id, if(merged_into IS NULL, 'resolved', 'dangling') AS outcome,
           if(merged_into IS NULL, member_id, NULL) AS root_id,
           if(merged_into IS NULL, 0, NULL) AS hops
    FROM member_profiles
    WHERE merged_into IS NULL OR merged_into NOT IN (SELECT member_id FROM member_profiles)
    UNION ALL
    SELECT p.member_id, outcome, root_id, hops + 1
    FROM chains c JOIN member_profiles p ON p.merged_into = c.member_id
)
SELECT member_id, coalesce(outcome, 'loop') AS outcome, root_id, hops
FROM member_profiles LEFT JOIN chains USING (member_id)
