SELECT client, request_key, pos, json_string(record, '$.Id') AS event_id,
       json_string(record, '$.Activity') AS activity, json_string(record, '$.UserId') AS user_id,
       json_string(record, '$.WorkspaceId') AS workspace_id,
       json_string(record, '$.ObjectId') AS object_id,
       CASE WHEN json_string(record, '$.CreationTime') LIKE '____-__-__T%'
            THEN try_cast(json_string(record, '$.CreationTime') AS TIMESTAMPTZ) END AS creation_time
FROM chain_records WHERE endpoint = 'activities'
