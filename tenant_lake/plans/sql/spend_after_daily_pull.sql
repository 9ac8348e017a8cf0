SELECT * FROM spend_history
UNION ALL
SELECT * EXCLUDE (pull_mode), pull_mode, DATE '2024-03-11'
FROM extract_subscription_costs n
WHERE NOT EXISTS (
    SELECT 1 FROM spend_history h
    WHERE h.client = n.client AND h.subscription_id = n.subscription_id
      AND h.usage_date = n.usage_date
      AND h.resource_group IS NOT DISTINCT FROM n.resource_group
      AND h.resource_type IS NOT DISTINCT FROM n.resource_type
      AND h.meter_category IS NOT DISTINCT FROM n.meter_category)
