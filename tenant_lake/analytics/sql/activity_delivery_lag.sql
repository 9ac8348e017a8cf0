WITH lags AS (
    SELECT client, day, (landed_at AT TIME ZONE 'UTC')::DATE - day AS lag, copies
    FROM first_deliveries
    JOIN (SELECT client, event_id, count(*) AS copies FROM activity_events GROUP BY ALL)
    USING (client, event_id)
), days AS (
    SELECT client, min(day) + unnest(range(max(day) - min(day) + 1))::INT AS day
    FROM lags GROUP BY client
)
SELECT client, day AS activity_date, count(lag) AS event_count,
       coalesce(sum(copies - 1), 0)::BIGINT AS extra_copies,
       count(*) FILTER (lag > 1) AS late_events, count(*) FILTER (lag > 28) AS beyond_lookback,
       max(lag)::INT AS max_lag_days
FROM days LEFT JOIN lags USING (client, day) GROUP BY ALL
