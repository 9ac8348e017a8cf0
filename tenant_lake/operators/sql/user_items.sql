-- Every element of the users array of a tree or artifact, with its first right field.
WITH holders AS (
    SELECT client, run_date, pos, workspace_id, NULL AS collection_name, NULL AS item_index,
           'workspace' AS object_type, workspace_id AS object_id, tree AS holder
    FROM scan_trees
    UNION ALL
    SELECT client, run_date, pos, workspace_id, collection_name, item_index, object_type,
           object_id, item
    FROM collection_items WHERE object_id IS NOT NULL
)
SELECT h.* EXCLUDE (holder), u.key::INT AS user_index, u.value AS entry,
       nullif(json_string(u.value, '$.graphId'), '') AS user_id,
       (SELECT first(coalesce(f.value, 'null') ORDER BY f.id) FROM json_each(u.value) f
        WHERE contains(f.key, 'UserAccessRight')) AS first_right
FROM holders h,
     json_each(CASE WHEN json_type(holder, '$.users') = 'ARRAY'
                    THEN json_extract(holder, '$.users') END) u
