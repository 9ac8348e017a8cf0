SELECT client, pos, json_string(record, '$.id') AS workspace_id,
       json_string(record, '$.name') AS workspace_name
FROM chain_records JOIN tenants USING (client)
WHERE list_contains(services, 'bi') AND endpoint = 'workspaces' AND request_key = 'all'
