-- The last tree of each workspace in each snapshot.
SELECT *, run_date = max(run_date) OVER (PARTITION BY client) AS is_current
FROM scan_trees
QUALIFY pos = max(pos) OVER (PARTITION BY client, run_date, workspace_id)
