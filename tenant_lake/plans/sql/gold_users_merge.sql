SELECT client, graph_id, email_address, display_name, run_date AS dwh_date
FROM workspace_users
QUALIFY run_date = min(run_date) OVER (PARTITION BY client, graph_id)
