WITH lists (client, batch_no, dataset, items) AS (
    SELECT client, batch_no, 'workspace_content', json_extract(result, '$.workspaces[*]')
    FROM successful_calls
    UNION ALL
    SELECT client, batch_no, 'datasources', json_extract(result, '$.datasourceInstances[*]')
    FROM successful_calls
)
SELECT client, batch_no, dataset, (n - 1)::INT AS item_index,
       if(dataset = 'datasources', json_string(item, '$.datasourceId'), json_string(item, '$.id'))
           AS id
FROM (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS n
      FROM lists)
