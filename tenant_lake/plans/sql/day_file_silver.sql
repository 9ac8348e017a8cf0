-- The silver rows of the day files: their key in gold, what they compare by, and what is shown.
WITH built (client, run_date, table_kind, table_name, key, content, shown) AS (
    SELECT client, run_date, 'fixed', 'users', [graph_id],
           to_json([graph_id, email_address, display_name]), [graph_id, NULL, NULL, display_name]
    FROM workspace_users
    UNION ALL
    SELECT client, run_date, 'fixed', 'user_access',
           [user_id, object_id, object_type, access_right] AS key, to_json(key), key
    FROM user_access
    UNION ALL
    SELECT client, run_date, 'fixed', 'workspace_content',
           [workspace_id, object_id, object_type] AS key, to_json(key), key
    FROM workspace_content
    UNION ALL
    SELECT client, run_date, 'fixed', 'workspaces', [json_string(record, '$.id')] AS key,
           to_json([key[1], json_string(record, '$.name')]),
           [key[1], NULL, NULL, json_string(record, '$.name')]
    FROM day_file_records WHERE dataset = 'workspaces'
    UNION ALL
    SELECT client, run_date, 'fixed', 'activities', [json_string(record, '$.Id')] AS key, to_json(key),
           [key[1], json_string(record, '$.ObjectId'), NULL, json_string(record, '$.UserId')]
    FROM day_file_records WHERE dataset = 'activities'
    UNION ALL
    SELECT client, run_date, 'dimension', collection_name, [source_id], to_json(attributes),
           [source_id, NULL, NULL, [a.value FOR a IN attributes IF a.key = 'name'][1]]
    FROM attribute_sets
)
SELECT * REPLACE (client[2:] AS client, content::VARCHAR AS content), client[1] = '2' AS is_latest
FROM built
