SELECT client, subscription_id, usage_date, resource_group, resource_type, meter_category,
       sum(total_cost) AS total_cost, run_date AS source_run_date, file_count
FROM (SELECT *, count(DISTINCT (run_date, file_kind)) OVER day AS file_count
      FROM cost_rows WHERE status = 'ok'
      WINDOW day AS (PARTITION BY client, subscription_id, usage_date)
      QUALIFY rank() OVER (day ORDER BY run_date DESC, file_kind) = 1)
GROUP BY ALL
