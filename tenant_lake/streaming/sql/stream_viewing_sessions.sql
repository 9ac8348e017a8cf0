WITH marked AS (
    SELECT *, creation_time > INTERVAL 30 MINUTES
                  + lag(creation_time) OVER (PARTITION BY client, user_id ORDER BY creation_time)
              AS after_gap
    FROM report_views WHERE user_id IS NOT NULL
)
SELECT client, user_id, min(creation_time) AS session_start, max(creation_time) AS session_end,
       count(*) AS view_count, count(DISTINCT object_id) AS report_count
FROM (SELECT *, count(*) FILTER (after_gap)
                    OVER (PARTITION BY client, user_id ORDER BY creation_time) AS session_no
      FROM marked)
GROUP BY client, user_id, session_no
