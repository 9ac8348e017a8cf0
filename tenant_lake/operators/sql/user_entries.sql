-- The valid user entries; collection_name is null for a workspace's members.
SELECT *, json_string(first_right, '$') AS access_right,
       json_string(entry, '$.principalType') AS principal_type
FROM user_items
WHERE user_id IS NOT NULL AND first_right IS NOT NULL
