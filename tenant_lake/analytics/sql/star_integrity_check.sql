WITH known (client, dimension, id) AS (
    SELECT client, 'user', graph_id FROM workspace_users
    UNION SELECT client, 'workspace', workspace_id FROM listed_workspaces
    UNION SELECT client, 'report', source_id FROM attribute_sets WHERE collection_name = 'reports'
), tested (client, check_name, dimension, id) AS (
    SELECT client, 'view_user', 'user', user_id FROM report_views
    UNION ALL SELECT client, 'view_workspace', 'workspace', workspace_id FROM report_views
    UNION ALL SELECT client, 'view_report', 'report', object_id FROM report_views
    UNION ALL
    SELECT client, 'grant_user', 'user', user_id
    FROM (SELECT DISTINCT * EXCLUDE (run_date) FROM user_access)
    UNION ALL
    SELECT client, 'content_workspace', 'workspace', workspace_id
    FROM (SELECT DISTINCT * EXCLUDE (run_date) FROM workspace_content)
)
SELECT client, check_name, count(*) AS fact_rows, count(*) FILTER (t.id IS NULL) AS null_keys,
       count(t.id) FILTER (k.id IS NULL) AS orphan_rows,
       count(DISTINCT t.id) FILTER (k.id IS NULL) AS orphan_keys
FROM tested t LEFT JOIN known k USING (client, dimension, id) GROUP BY ALL
