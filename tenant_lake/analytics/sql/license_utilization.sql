WITH active AS (
    SELECT DISTINCT client, user_id, true AS is_active
    FROM first_deliveries WHERE day BETWEEN '2024-02-12' AND '2024-03-11'
)
SELECT client, sku_id, min(sku_name) AS sku_name, count(*) AS holders,
       count(*) FILTER (NOT is_disabled AND is_active) AS active_holders,
       count(*) FILTER (NOT is_disabled AND is_active IS NULL) AS idle_holders,
       count(*) FILTER (is_disabled) AS disabled_holders
FROM held_licences JOIN directory_users USING (client, user_id)
LEFT JOIN active USING (client, user_id)
GROUP BY ALL
