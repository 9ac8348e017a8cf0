WITH users AS (
    SELECT client, pos, json_string(record, '$.id') AS user_id,
           json_string(record, '$.displayName') AS display_name
    FROM chain_records JOIN tenants USING (client)
    WHERE list_contains(services, 'directory') AND endpoint = 'users' AND request_key = 'all'
)
SELECT users.*,
       CASE WHEN licences IS NULL THEN 'failed' WHEN len(licences) > 0 THEN 'licensed'
            ELSE 'unlicensed' END AS outcome,
       len(licences) AS license_count
FROM users LEFT JOIN good_lookups USING (client, user_id)
