-- The records of the workspace lists that are JSON objects.
SELECT client, run_date, pos, record, json_string(record, '$.id') AS workspace_id
FROM (SELECT *, try_cast(doc AS JSON) AS record FROM workspace_lists)
WHERE json_type(record) = 'OBJECT'
