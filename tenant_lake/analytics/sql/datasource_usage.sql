WITH described AS (
    SELECT client, json_string(s.value, '$.datasourceId') AS datasource_id, s.value AS source
    FROM scan_calls,
         json_each(to_json(json_extract(try_cast(result_body AS JSON),
                                        '$.datasourceInstances[*]'))) s
    WHERE error_text IS NULL AND datasource_id <> ''
    QUALIFY row_number() OVER (PARTITION BY client, datasource_id
                               ORDER BY batch_no, detail_level, s.key::INT) = 1
), used AS (
    SELECT client, json_string(id, '$') AS datasource_id,
           count(DISTINCT (object_type, object_id)) AS artifacts,
           count(DISTINCT workspace_id) AS workspaces
    FROM (SELECT *, unnest(json_extract(item, '$.datasourceUsages[*].datasourceInstanceId')) AS id
          FROM current_artifacts)
    WHERE datasource_id <> '' GROUP BY ALL
)
SELECT client, datasource_id, source IS NOT NULL AS is_described,
       json_string(source, '$.datasourceType') AS datasource_type,
       json_string(source, '$.connectionDetails.server') AS server_name,
       json_string(source, '$.connectionDetails.database') AS database_name,
       coalesce(artifacts, 0) AS artifact_count, coalesce(workspaces, 0) AS workspace_count
FROM described FULL JOIN used USING (client, datasource_id)
