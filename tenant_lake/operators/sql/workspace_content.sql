SELECT client, run_date, workspace_id, object_id, object_type
FROM collection_items WHERE object_id IS NOT NULL
