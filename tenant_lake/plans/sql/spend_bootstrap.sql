WITH seeds AS (
    SELECT * FROM readable_cost_files WHERE file_kind IN ('silver', 'historical')
    QUALIFY row_number() OVER (PARTITION BY client, subscription_id
                               ORDER BY file_kind DESC, run_date DESC) = 1
)
SELECT client, subscription_id, usage_date, resource_group, resource_type, meter_category,
       total_cost, file_kind AS source_kind, run_date AS source_run_date
FROM cost_rows SEMI JOIN seeds USING (client, subscription_id, file_kind, run_date)
WHERE status = 'ok'
