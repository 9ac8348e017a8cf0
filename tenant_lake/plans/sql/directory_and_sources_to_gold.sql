WITH people AS (
    SELECT client, json_string(record, '$.id') AS user_id, record
    FROM chain_records JOIN tenants USING (client)
    WHERE list_contains(services, 'directory') AND endpoint = 'users' AND request_key = 'all'
      AND user_id IS NOT NULL
    QUALIFY pos = max(pos) OVER (PARTITION BY client, user_id)
), held AS (
    SELECT client, user_id, unnest(licences) AS licence
    FROM people JOIN good_lookups USING (client, user_id)
), instances AS (
    SELECT client, batch_no, unnest(items) AS item, generate_subscripts(items, 1) AS n
    FROM (SELECT client, batch_no, json_extract(result, '$.datasourceInstances[*]') AS items
          FROM successful_calls JOIN extract_workspace_content USING (client, batch_no)
          WHERE landed)
)
SELECT client, 'dim_directory_users' AS table_name, user_id AS row_id, NULL::VARCHAR AS sku_id,
       json_string(record, '$.displayName') AS label, json_string(record, '$.department') AS detail
FROM people
UNION ALL
SELECT client, 'fact_user_licenses', user_id, json_string(licence, '$.skuId') AS sku_id,
       min(json_string(licence, '$.skuPartNumber')), NULL
FROM held WHERE sku_id IS NOT NULL GROUP BY client, user_id, sku_id
UNION ALL
SELECT client, 'dim_datasources', json_string(item, '$.datasourceId') AS row_id, NULL,
       json_string(item, '$.datasourceType'), json_string(item, '$.connectionDetails.server')
FROM instances WHERE row_id <> ''
QUALIFY row_number() OVER (PARTITION BY client, row_id ORDER BY batch_no, n) = 1
