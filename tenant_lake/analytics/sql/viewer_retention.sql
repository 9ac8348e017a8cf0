WITH user_weeks AS (
    SELECT *, min(week) OVER (PARTITION BY client, user_id) AS cohort_week,
           max(week) OVER (PARTITION BY client) AS last_week
    FROM (SELECT DISTINCT client, user_id, date_trunc('week', day)::DATE AS week
          FROM report_views WHERE user_id IS NOT NULL)
)
SELECT *, active_viewers / cohort_size AS retention
FROM (SELECT client, cohort_week, week_offset, count(DISTINCT user_id) AS cohort_size,
             count(*) FILTER (week = cohort_week + 7 * week_offset) AS active_viewers
      FROM (SELECT *, unnest(range((last_week - cohort_week) // 7 + 1))::INT AS week_offset
            FROM user_weeks)
      GROUP BY ALL)
