SELECT client, run_date, workspace_id,
       (SELECT count(*)::INT FROM json_each(record)
        WHERE type <> 'NULL' AND key NOT IN ('client', 'dwh_date')) AS filled_count
FROM listed_workspaces
