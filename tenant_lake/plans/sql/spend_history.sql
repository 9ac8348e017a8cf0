SELECT * FROM spend_append
QUALIFY rank() OVER (
    PARTITION BY client, subscription_id, usage_date, resource_group, resource_type, meter_category
    ORDER BY source_kind = 'daily', source_run_date) = 1
