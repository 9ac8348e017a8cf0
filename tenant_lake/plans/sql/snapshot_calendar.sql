-- Each tenant's snapshots, numbered, with their neighbours.
SELECT *, row_number() OVER w AS snapshot_no, lag(run_date) OVER w AS previous_run_date,
       lead(run_date) OVER w AS next_run_date
FROM (SELECT DISTINCT client, run_date FROM scan_trees)
WINDOW w AS (PARTITION BY client ORDER BY run_date)
