-- The stored scans, and those landed today under a date that comes after every other load.
SELECT client, run_date, pos, doc FROM workspace_scans
UNION ALL
SELECT client, DATE '9999-12-31', row_number() OVER (), doc::VARCHAR FROM landed_trees
