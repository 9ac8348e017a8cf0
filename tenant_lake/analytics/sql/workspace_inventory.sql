WITH people AS (
    SELECT client, workspace_id, count(DISTINCT user_id) AS everyone,
           count(DISTINCT user_id) FILTER (collection_name IS NULL) AS members,
           count(DISTINCT user_id) FILTER (collection_name IS NULL AND access_right = 'Admin')
               AS admins
    FROM settled_entries WHERE is_current GROUP BY ALL
)
SELECT client, workspace_id, json_string(tree, '$.name') AS workspace_name,
       json_string(tree, '$.state') AS workspace_state,
       coalesce(members, 0) AS member_count, coalesce(admins, 0) AS admin_count,
       count(*) FILTER (object_type = 'report') AS report_count,
       count(*) FILTER (object_type = 'dataset') AS dataset_count,
       count(*) FILTER (object_type = 'dashboard') AS dashboard_count,
       count(*) FILTER (object_type = 'dataflow') AS dataflow_count,
       count(*) FILTER (object_type NOT IN ('report', 'dataset', 'dashboard', 'dataflow'))
           AS other_count,
       coalesce(everyone - members, 0) AS outside_users
FROM current_trees
LEFT JOIN people USING (client, workspace_id)
LEFT JOIN current_artifacts USING (client, workspace_id)
GROUP BY ALL
