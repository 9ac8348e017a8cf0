-- Usage records with their day and month, and null amounts as 0.
SELECT *, (usage_ts AT TIME ZONE 'UTC')::DATE AS usage_date,
       date_trunc('month', usage_ts AT TIME ZONE 'UTC')::DATE AS month_start,
       coalesce(cost_amount, 0)::DECIMAL(38, 12) AS cost
FROM usage_records
