SELECT month_start,
       CASE grouping(client, subscription_id, resource_group)
            WHEN 0 THEN 'resource_group' WHEN 1 THEN 'subscription' WHEN 3 THEN 'client' ELSE 'all'
       END AS rollup_level,
       client, subscription_id, resource_group, sum(cost) AS total_cost,
       sum(least(cost, 0)) AS refunds, count(*) AS record_count
FROM charges GROUP BY month_start, ROLLUP (client, subscription_id, resource_group)
