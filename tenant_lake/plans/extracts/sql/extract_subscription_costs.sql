WITH pulls AS (
    SELECT DISTINCT client, subscription_id, pull_mode
    FROM cost_backfill_plan WHERE NOT is_ambiguous AND pull_mode IS NOT NULL
)
SELECT pulls.client, subscription_id, pull_mode, usage_date, resource_group, resource_type,
       meter_category, sum(cost) AS total_cost
FROM pulls JOIN charges USING (subscription_id)
WHERE if(pull_mode = 'daily', usage_date = '2024-03-10',
         usage_date BETWEEN '2023-03-13' AND '2024-03-11')
GROUP BY ALL
