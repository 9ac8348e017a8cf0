-- The scanned workspaces of the tenants whose batches all succeeded.
SELECT client, unnest(json_extract(result, '$.workspaces[*]')) AS doc
FROM successful_calls JOIN extract_workspace_content USING (client, batch_no)
WHERE landed
