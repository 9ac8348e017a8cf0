-- The rows of gold a week before the run date and after all loads. No SQL can tell its files.
WITH offers AS (
    SELECT client, table_name, run_date, key, run_date AS day, NULL::DECIMAL(38, 12) AS cost
    FROM gold_offers WHERE table_name NOT IN ('fact_activities', 'fact_spend')
    UNION ALL
    SELECT client, 'fact_activities', (landed_at AT TIME ZONE 'UTC')::DATE, [event_id],
           (creation_time AT TIME ZONE 'UTC')::DATE, NULL
    FROM activity_events
    UNION ALL
    SELECT client, 'fact_spend', run_date,
           [subscription_id, usage_date::VARCHAR, resource_group, resource_type, meter_category],
           usage_date, total_cost
    FROM cost_rows WHERE status = 'ok'
), inserted AS (
    SELECT * FROM offers
    QUALIFY run_date = min(run_date) OVER (PARTITION BY client, table_name, key)
)
SELECT client, table_name, date_trunc('month', day)::DATE AS month_start,
       count(*) FILTER (run_date < DATE '2024-03-04') AS rows_before, rows_before AS rows_compacted,
       count(*) AS rows_after, sum(cost) AS total_cost
FROM inserted GROUP BY client, table_name, month_start
