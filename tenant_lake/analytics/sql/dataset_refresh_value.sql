WITH refreshed AS (
    SELECT client, object_id, count(*) AS refreshes FROM first_deliveries
    WHERE activity = 'RefreshDataset' AND day BETWEEN '2024-02-12' AND '2024-03-11' GROUP BY ALL
), viewed AS (
    SELECT client, upstream_id AS object_id, view_count AS views FROM lineage_usage_rollup
)
SELECT client, object_id AS dataset_id, workspace_id, coalesce(refreshes, 0) AS refresh_count,
       coalesce(views, 0) AS view_count,
       if(views > 0, if(refreshes > 0, 'in_use', 'stale'), if(refreshes > 0, 'wasted', 'idle'))
           AS verdict
FROM current_artifacts
LEFT JOIN refreshed USING (client, object_id) LEFT JOIN viewed USING (client, object_id)
WHERE object_type = 'dataset'
