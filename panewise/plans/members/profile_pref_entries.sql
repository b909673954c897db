SELECT member_id, unnest(map_keys(prefs)) AS pref_key, unnest(map_values(prefs)) AS pref_value
FROM member_profiles
