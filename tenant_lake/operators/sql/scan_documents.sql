-- The scan documents under study.
SELECT client, run_date, pos, doc FROM workspace_scans
