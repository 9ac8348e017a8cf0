SELECT client, run_date, pos, NULL AS collection_name, NULL AS item_index, NULL AS user_index,
       if(json_type(try_cast(doc AS JSON)) = 'OBJECT', 'no_workspace_id', 'bad_document') AS reason
FROM workspace_scans ANTI JOIN scan_trees USING (client, run_date, pos)
UNION ALL
SELECT client, run_date, pos, collection_name, item_index, NULL,
       if(json_type(item) = 'OBJECT', 'no_object_id', 'not_an_object')
FROM collection_items WHERE object_id IS NULL
UNION ALL
SELECT client, run_date, pos, collection_name, item_index, user_index,
       CASE WHEN user_id IS NOT NULL THEN 'no_access_right'
            WHEN json_type(entry) = 'OBJECT' THEN 'no_graph_id' ELSE 'not_an_object' END
FROM user_items WHERE user_id IS NULL OR first_right IS NULL
