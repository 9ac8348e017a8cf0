SELECT client, run_date, pos, collection_name, item_index, workspace_id, object_id
FROM collection_items WHERE object_id IS NOT NULL
