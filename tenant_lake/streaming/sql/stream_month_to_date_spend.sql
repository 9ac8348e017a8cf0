SELECT client, subscription_id, usage_date, sum(cost) AS day_cost,
       sum(sum(cost)) OVER (PARTITION BY client, subscription_id, month_start ORDER BY usage_date)
           AS month_to_date_cost,
       max(posted_at) AS last_posted_at
FROM charges GROUP BY client, subscription_id, month_start, usage_date
