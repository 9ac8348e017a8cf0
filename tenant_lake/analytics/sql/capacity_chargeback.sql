WITH pools AS (
    SELECT client, month_start, sum(cost) AS pool_cost
    FROM charges WHERE meter_category = 'BI Capacity' GROUP BY ALL
), viewing AS (
    SELECT client, date_trunc('month', day)::DATE AS month_start, workspace_id, count(*) AS views
    FROM report_views GROUP BY ALL
)
SELECT client, month_start, workspace_id, coalesce(views, 0) AS view_count, pool_cost,
       pool_cost::DOUBLE * coalesce(views / sum(views) OVER (PARTITION BY client, month_start), 1)
           AS allocated_cost
FROM pools LEFT JOIN viewing USING (client, month_start)
