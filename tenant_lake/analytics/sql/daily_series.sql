-- The cost of each subscription and meter category on each day with charges.
SELECT client, subscription_id, meter_category, usage_date, sum(cost) AS day_cost
FROM charges GROUP BY ALL
