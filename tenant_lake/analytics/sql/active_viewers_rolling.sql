WITH user_days AS (
    SELECT DISTINCT client, user_id, day FROM report_views WHERE user_id IS NOT NULL
), days AS (
    SELECT client, min(day) + unnest(range(max(day) - min(day) + 1))::INT AS view_date
    FROM user_days GROUP BY client
)
SELECT *, viewers_1d / nullif(viewers_28d, 0) AS stickiness
FROM (SELECT client, view_date,
             count(DISTINCT user_id) FILTER (day = view_date) AS viewers_1d,
             count(DISTINCT user_id) FILTER (view_date - day BETWEEN 0 AND 6) AS viewers_7d,
             count(DISTINCT user_id) FILTER (view_date - day BETWEEN 0 AND 27) AS viewers_28d
      FROM days JOIN user_days USING (client) GROUP BY ALL)
