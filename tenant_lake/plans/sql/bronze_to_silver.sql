WITH stored (client, run_date, table_kind, table_name) AS (
    SELECT client, run_date, 'fixed', 'workspaces' FROM listed_workspaces
    UNION ALL
    SELECT client, (landed_at AT TIME ZONE 'UTC')::DATE, 'fixed', 'activities' FROM activity_events
    UNION ALL SELECT client, run_date, 'fixed', 'users' FROM workspace_users
    UNION ALL SELECT client, run_date, 'fixed', 'user_access' FROM user_access
    UNION ALL SELECT client, run_date, 'fixed', 'workspace_content' FROM workspace_content
    UNION ALL SELECT client, run_date, 'dimension', collection_name FROM attribute_sets
)
SELECT *, count(*) AS row_count FROM stored GROUP BY ALL
