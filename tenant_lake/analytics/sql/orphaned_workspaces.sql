WITH admins AS (
    SELECT DISTINCT client, workspace_id, user_id, is_disabled
    FROM current_members LEFT JOIN directory_users USING (client, user_id)
    WHERE access_right = 'Admin'
), content AS (
    SELECT client, workspace_id, count(*) AS artifacts FROM current_artifacts GROUP BY ALL
)
SELECT client, workspace_id, json_string(tree, '$.name') AS workspace_name,
       count(*) FILTER (is_disabled) AS disabled_admins,
       count(user_id) FILTER (is_disabled IS NULL) AS unknown_admins,
       coalesce(artifacts, 0) AS artifact_count
FROM current_trees
JOIN complete_directories USING (client)
LEFT JOIN admins USING (client, workspace_id)
LEFT JOIN content USING (client, workspace_id)
WHERE json_string(tree, '$.state') = 'Active'
GROUP BY ALL HAVING count(*) FILTER (NOT is_disabled) = 0
