-- Every element of a tree's arrays other than users; object_id is null unless it is an artifact.
SELECT client, run_date, pos, workspace_id, c.key AS collection_name,
       rtrim(c.key, 's') AS object_type, c.id AS collection_index, i.key::INT AS item_index,
       i.value AS item,
       coalesce(nullif(json_string(i.value, '$.id'), ''),
                nullif(json_string(i.value, '$.objectId'), '')) AS object_id
FROM scan_trees, json_each(tree) c, json_each(CASE WHEN c.type = 'ARRAY' THEN c.value END) i
WHERE c.key <> 'users'
