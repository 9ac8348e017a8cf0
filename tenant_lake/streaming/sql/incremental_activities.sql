SELECT client, dwh_date, count(*) AS events_added,
       count(*) FILTER (dwh_date - day > 1) AS backfilled
FROM (SELECT *, (landed_at AT TIME ZONE 'UTC')::DATE AS dwh_date FROM first_deliveries)
GROUP BY ALL
