-- The scan documents that are JSON objects with a workspace id.
SELECT client, run_date, pos, tree, json_string(tree, '$.id') AS workspace_id
FROM (SELECT *, try_cast(doc AS JSON) AS tree FROM scan_documents)
WHERE json_string(tree, '$.id') <> ''
