SELECT member_id,
       coalesce(
           nullif(regexp_replace(ltrim(display_name, ' '), '([^ ])[^ ]* *', '\1.', 'g'), ''),
           'member ' || member_id
       ) AS label
FROM member_profiles
