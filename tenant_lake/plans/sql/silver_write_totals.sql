WITH counts (table_name, row_count) AS (
    SELECT if(table_kind = 'fixed', '', 'dimensions/') || table_name, row_count
    FROM bronze_to_silver
    UNION ALL
    SELECT unnest(['workspaces', 'activities', 'users', 'user_access', 'workspace_content']), 0
)
SELECT table_name, sum(row_count)::BIGINT AS rows_written, rows_written AS rows_stored
FROM counts GROUP BY table_name
