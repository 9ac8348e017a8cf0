SELECT client, date_trunc('month', day)::DATE AS month_start, department,
       count(*) FILTER (channel = 'Web') AS web_views,
       count(*) FILTER (channel = 'Desktop') AS desktop_views,
       count(*) FILTER (channel = 'Mobile') AS mobile_views,
       count(*) FILTER (channel = 'Embedded') AS embedded_views,
       count(*) FILTER (coalesce(channel, '') NOT IN ('Web', 'Desktop', 'Mobile', 'Embedded'))
           AS other_views,
       count(DISTINCT user_id) AS viewer_count
FROM (SELECT *, json_extract_string(try_cast(extra_json AS JSON), '$.ConsumptionMethod') AS channel
      FROM report_views)
LEFT JOIN directory_users USING (client, user_id)
GROUP BY ALL
