WITH records (client, input_name, run_date) AS (
    SELECT client, 'workspace_lists', run_date FROM workspace_lists
    UNION ALL SELECT client, 'workspace_scans', run_date FROM workspace_scans
    UNION ALL
    SELECT client, 'activity_events', (landed_at AT TIME ZONE 'UTC')::DATE FROM activity_events
    UNION ALL SELECT client, 'cost_files', run_date FROM cost_rows WHERE status = 'ok'
    UNION ALL
    SELECT client, 'inserted_events', (landed_at AT TIME ZONE 'UTC')::DATE FROM first_deliveries
    UNION ALL
    SELECT client, 'users', DATE '2024-03-11'
    FROM chain_records WHERE endpoint = 'users' AND request_key = 'all'
    UNION ALL SELECT client, 'licenses', DATE '2024-03-11' FROM good_lookups, unnest(licences)
)
SELECT *, count(*) AS row_count FROM records GROUP BY ALL
