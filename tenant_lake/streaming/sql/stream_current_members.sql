WITH newest AS (
    SELECT * FROM scan_trees
    QUALIFY row_number() OVER (PARTITION BY client, workspace_id
                               ORDER BY run_date DESC, pos DESC) = 1
)
SELECT DISTINCT client, workspace_id, user_id, access_right, run_date
FROM user_entries SEMI JOIN newest USING (client, run_date, pos)
WHERE collection_name IS NULL
