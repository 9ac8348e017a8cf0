WITH covered AS (
    SELECT client, subscription_id, run_date - 1 AS usage_date
    FROM readable_cost_files WHERE file_kind = 'daily'
), sides AS (
    SELECT *, total_cost AS landed
    FROM cost_rows WHERE file_kind = 'daily' AND usage_date = run_date - 1
    UNION ALL BY NAME
    SELECT *, cost AS metered
    FROM charges SEMI JOIN covered USING (client, subscription_id, usage_date)
)
SELECT client, subscription_id, usage_date, resource_group, resource_type, meter_category,
       sum(landed) AS landed_cost, sum(metered) AS metered_cost,
       coalesce(sum(metered), 0) - coalesce(sum(landed), 0) AS difference
FROM sides GROUP BY ALL HAVING difference <> 0
