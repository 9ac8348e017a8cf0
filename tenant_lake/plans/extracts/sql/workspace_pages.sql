SELECT client, pos, json_string(record, '$.id') AS workspace_id,
       CASE WHEN json_type(record) = 'OBJECT' THEN len(json_keys(record))::INT END AS field_count
FROM chain_records JOIN tenants USING (client)
WHERE list_contains(services, 'bi') AND endpoint = 'workspaces' AND request_key = 'all'
