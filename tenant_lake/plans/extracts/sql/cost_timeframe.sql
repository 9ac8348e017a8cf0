SELECT DISTINCT p.client, subscription_id, pull_mode AS file_kind, usage_id, usage_ts, cost_amount
FROM cost_backfill_plan p JOIN charges USING (subscription_id)
WHERE NOT is_ambiguous
  AND CASE pull_mode WHEN 'daily' THEN usage_date = '2024-03-10'
                     WHEN 'historical' THEN usage_date BETWEEN '2023-03-13' AND '2024-03-11' END
