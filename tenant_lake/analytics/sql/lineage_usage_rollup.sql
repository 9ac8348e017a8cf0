WITH fed AS (
    SELECT i.client, upstream_id, object_id
    FROM lineage_impact i
    JOIN current_artifacts a ON a.client = i.client AND object_id = downstream_id
    WHERE object_type = 'report'
)
SELECT client, upstream_id, count(DISTINCT object_id) AS downstream_reports,
       count(event_id) AS view_count, count(DISTINCT user_id) AS viewer_count
FROM (SELECT DISTINCT client, upstream_id FROM lineage_links)
LEFT JOIN fed USING (client, upstream_id)
LEFT JOIN recent_views USING (client, object_id)
GROUP BY ALL
