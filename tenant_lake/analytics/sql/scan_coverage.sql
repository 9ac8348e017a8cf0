WITH listed AS (
    SELECT DISTINCT client, run_date, workspace_id FROM listed_workspaces WHERE workspace_id <> ''
), scanned AS (
    SELECT DISTINCT client, run_date, workspace_id FROM scan_trees
)
SELECT client, run_date, count(l.workspace_id) AS listed, count(s.workspace_id) AS scanned,
       count(*) - count(s.workspace_id) AS not_scanned,
       count(*) - count(l.workspace_id) AS not_listed
FROM listed l FULL JOIN scanned s USING (client, run_date, workspace_id)
GROUP BY ALL
