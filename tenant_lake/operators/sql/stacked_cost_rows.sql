SELECT * EXCLUDE (row_index, status) FROM cost_rows WHERE status = 'ok'
QUALIFY row_number() OVER (
    PARTITION BY client, subscription_id, usage_date, resource_group, resource_type, meter_category
    ORDER BY run_date, file_kind, total_cost) = 1
UNION ALL BY NAME
SELECT client, subscription_id, usage_date, resource_group, resource_type, meter_category,
       sum(cost) AS total_cost, count(*) AS record_count
FROM charges GROUP BY ALL
