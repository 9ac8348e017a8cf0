SELECT client, subscription_id, usage_date, resource_group, resource_type, meter_category,
       sum(cost) AS total_cost, count(*) AS record_count
FROM charges WHERE usage_date BETWEEN '2023-03-13' AND '2024-03-11'
GROUP BY ALL
