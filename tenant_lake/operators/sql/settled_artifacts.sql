-- The last mention of each artifact among the settled trees.
SELECT a.*, t.is_current
FROM scan_artifacts a JOIN settled_trees t USING (client, run_date, pos)
QUALIFY row_number() OVER (PARTITION BY client, run_date, object_type, object_id
                           ORDER BY pos DESC, collection_index DESC, item_index DESC) = 1
