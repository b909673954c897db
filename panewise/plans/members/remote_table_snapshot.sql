SELECT member_id::VARCHAR AS member_key, display_name, segment, about,
       (epoch_us(joined_at) - (epoch_us(joined_at) % 1000 + 1000) % 1000) // 1000 AS joined_ms
FROM member_profiles
