-- A link from each upstream id to the current artifact that names it.
SELECT DISTINCT client, json_string(id, '$') AS upstream_id, object_id AS downstream_id,
       workspace_id
FROM (SELECT *, unnest(list_concat(
                    [json_extract(item, '$.datasetId')],
                    json_extract(item, '$.tiles[*].reportId'),
                    json_extract(item, '$.upstreamDataflows[*].targetDataflowId'),
                    json_extract(item, '$.upstreamDatasets[*].targetDatasetId'),
                    json_extract(item, '$.datasourceUsages[*].datasourceInstanceId'))) AS id
      FROM current_artifacts)
WHERE upstream_id <> ''
