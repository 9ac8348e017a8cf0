WITH rejects (client, input_name, reason) AS (
    SELECT client, 'workspace_lists', 'bad_document'
    FROM workspace_lists ANTI JOIN listed_workspaces USING (client, run_date, pos)
    UNION ALL SELECT client, 'workspace_scans', reason FROM scan_quarantine
    UNION ALL SELECT client, 'cost_files', status FROM cost_rows WHERE status <> 'ok'
)
SELECT *, count(*) AS row_count FROM rejects GROUP BY ALL
