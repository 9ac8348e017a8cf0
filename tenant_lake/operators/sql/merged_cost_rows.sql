SELECT * FROM stacked_cost_rows
QUALIFY rank() OVER (
    PARTITION BY client, subscription_id, usage_date, resource_group, resource_type, meter_category
    ORDER BY file_kind IS NULL) = 1
