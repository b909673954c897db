SELECT member_id, view_id AS input_value, display_name AS stored_value
FROM page_view_log LEFT JOIN member_profiles USING (member_id)
