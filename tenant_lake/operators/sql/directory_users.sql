-- The last record of each id in a complete directory.
SELECT client, json_string(record, '$.id') AS user_id,
       json_string(record, '$.department') AS department,
       json_string(record, '$.userType') AS user_type,
       coalesce(json_extract(record, '$.accountEnabled')::VARCHAR = 'false', false) AS is_disabled
FROM chain_records
WHERE endpoint = 'users' AND request_key = 'all' AND user_id IS NOT NULL
QUALIFY pos = max(pos) OVER (PARTITION BY client, user_id)
