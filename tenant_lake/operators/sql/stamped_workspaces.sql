SELECT client, run_date AS dwh_date, workspace_id,
       (SELECT coalesce(string_agg(key, ',' ORDER BY key), '') FROM json_each(record)
        WHERE key NOT IN ('client', 'dwh_date')) AS field_names
FROM listed_workspaces
