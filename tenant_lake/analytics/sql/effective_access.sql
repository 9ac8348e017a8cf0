WITH paths AS (
    SELECT client, a.object_type, a.object_id, user_id, workspace_id, access_right,
           'workspace' AS path
    FROM current_artifacts a JOIN current_members USING (client, workspace_id)
    UNION
    SELECT client, object_type, object_id, user_id, workspace_id, access_right, 'direct'
    FROM settled_entries WHERE is_current AND collection_name IS NOT NULL
)
SELECT client, object_type, object_id, user_id, workspace_id,
       if(min(path) = max(path), min(path), 'both') AS access_path,
       coalesce(string_agg(access_right, ',' ORDER BY access_right) FILTER (path = 'workspace'), '')
           AS workspace_rights,
       coalesce(string_agg(access_right, ',' ORDER BY access_right) FILTER (path = 'direct'), '')
           AS direct_rights
FROM paths GROUP BY ALL
