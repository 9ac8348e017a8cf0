WITH stored (client, table_name, type_label, run_date) AS (
    SELECT client, 'users', 'workspace', run_date FROM user_entries WHERE collection_name IS NULL
    UNION ALL
    SELECT client, 'user_access', coalesce(collection_name, 'workspace'), run_date FROM user_entries
    UNION ALL SELECT client, 'workspace_content', collection_name, run_date FROM scan_artifacts
    UNION ALL
    SELECT client, collection_name, collection_name, run_date
    FROM scan_artifacts WHERE collection_name IN ('reports', 'datasets')
)
SELECT *, count(*) AS row_count
FROM stored SEMI JOIN current_trees USING (client, run_date) GROUP BY ALL
