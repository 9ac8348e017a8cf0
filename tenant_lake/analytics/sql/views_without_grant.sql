WITH dated AS (
    SELECT v.*, c.run_date
    FROM report_views v ASOF JOIN snapshot_calendar c ON v.client = c.client AND v.day >= c.run_date
    WHERE user_id IS NOT NULL AND object_id IS NOT NULL
), reports AS (
    SELECT client, run_date, object_id, workspace_id AS holder
    FROM settled_artifacts WHERE object_type = 'report'
), allowed AS (
    SELECT r.client, r.run_date, r.object_id, user_id
    FROM reports r
    JOIN settled_entries e ON e.client = r.client AND e.run_date = r.run_date
                          AND e.workspace_id = holder
    WHERE collection_name IS NULL OR object_type = 'report' AND e.object_id = r.object_id
)
SELECT client, user_id, object_id AS report_id,
       if(holder IS NULL, 'unknown_report', 'no_grant') AS reason, count(*) AS view_count,
       min(creation_time) AS first_view, max(creation_time) AS last_view
FROM dated
LEFT JOIN reports USING (client, run_date, object_id)
ANTI JOIN allowed USING (client, run_date, object_id, user_id)
GROUP BY ALL
