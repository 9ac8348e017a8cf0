SELECT b.*, detail_level, scan_id,
       len(json_extract(result, '$.workspaces[*]')) AS workspaces_found,
       len(json_extract(result, '$.datasourceInstances[*]')) AS datasources_found,
       bool_and(result IS NOT NULL) OVER (PARTITION BY client) AS landed
FROM scan_batches b LEFT JOIN successful_calls USING (client, batch_no)
