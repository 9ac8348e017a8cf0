-- The key of every row that a run date offers to a gold table.
SELECT client, 'dim_users' AS table_name, run_date, [graph_id] AS key FROM workspace_users
UNION ALL SELECT client, 'dim_workspaces', run_date, [workspace_id] FROM listed_workspaces
UNION ALL
SELECT client, 'dim_' || collection_name, run_date, [source_id]
FROM attribute_sets WHERE collection_name IN ('reports', 'datasets')
UNION ALL
SELECT client, 'fact_user_access', run_date, [user_id, object_id, access_right, object_type]
FROM user_access
UNION ALL
SELECT client, 'fact_workspace_content', run_date, [workspace_id, object_id, object_type]
FROM workspace_content
UNION ALL
SELECT client, 'fact_activities', (landed_at AT TIME ZONE 'UTC')::DATE, [event_id]
FROM activity_events
UNION ALL
SELECT client, 'fact_spend', run_date,
       [subscription_id, usage_date::VARCHAR, resource_group, resource_type, meter_category]
FROM cost_rows WHERE status = 'ok'
