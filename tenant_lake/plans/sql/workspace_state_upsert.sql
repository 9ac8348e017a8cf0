SELECT client, workspace_id, json_string(record, '$.name') AS workspace_name,
       json_string(record, '$.state') AS workspace_state,
       min(run_date) OVER (PARTITION BY client, workspace_id) AS first_seen, run_date AS last_seen,
       run_date < max(run_date) OVER (PARTITION BY client) AS is_removed
FROM listed_workspaces WHERE workspace_id <> ''
QUALIFY row_number() OVER (PARTITION BY client, workspace_id ORDER BY run_date DESC, pos DESC) = 1
