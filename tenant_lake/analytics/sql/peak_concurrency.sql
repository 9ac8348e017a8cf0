WITH open_minutes AS (
    SELECT client, user_id, session_start,
           unnest(generate_series(date_trunc('minute', session_start), session_end,
                                  INTERVAL 1 MINUTE)) AS minute
    FROM stream_viewing_sessions
)
SELECT client, (minute AT TIME ZONE 'UTC')::DATE AS view_date,
       count(DISTINCT (user_id, session_start)) AS session_count, max(level) AS peak_sessions,
       first(minute ORDER BY level DESC, minute) AS peak_minute
FROM (SELECT *, count(*) OVER (PARTITION BY client, minute) AS level FROM open_minutes)
GROUP BY ALL
