SELECT * FROM spend_bootstrap
UNION ALL
SELECT client, subscription_id, usage_date, resource_group, resource_type, meter_category,
       total_cost, file_kind, run_date
FROM cost_rows WHERE status = 'ok' AND file_kind = 'daily'
