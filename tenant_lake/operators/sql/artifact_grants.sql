SELECT client, run_date, user_id, object_id, access_right, object_type
FROM user_entries WHERE collection_name IS NOT NULL
