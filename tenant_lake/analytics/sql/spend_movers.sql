WITH months AS (
    SELECT client, unnest(generate_series(min(month_start) + INTERVAL 1 MONTH,
                                          max(month_start)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS m
    FROM charges GROUP BY client
), items AS (
    SELECT client, m, subscription_id, resource_group, meter_category,
           sum(if(month_start = m - INTERVAL 1 MONTH, cost, 0)) AS previous_cost,
           sum(if(month_start = m, cost, 0)) AS current_cost
    FROM months JOIN charges USING (client) GROUP BY ALL
)
SELECT client, m AS month_start,
       row_number() OVER (PARTITION BY client, m
                          ORDER BY abs(current_cost - previous_cost) DESC, subscription_id,
                                   resource_group NULLS FIRST, meter_category NULLS FIRST)::INT
           AS mover_rank,
       subscription_id, resource_group, meter_category, previous_cost, current_cost,
       current_cost - previous_cost AS cost_change
FROM items WHERE current_cost <> previous_cost QUALIFY mover_rank <= 5
