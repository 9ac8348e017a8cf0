WITH needed AS (
    SELECT client, endpoint, request_key, 0 AS page_no FROM parsed_pages
    UNION
    SELECT client, endpoint, request_key, page_no + 1 FROM parsed_pages WHERE asks AND page_no >= 0
    EXCEPT
    SELECT client, endpoint, request_key, page_no FROM parsed_pages WHERE asks
), stops AS (
    SELECT client, endpoint, request_key, min(page_no) AS stop_page FROM needed GROUP BY ALL
)
SELECT client, endpoint, request_key,
       coalesce(max(CASE WHEN is_good THEN 'complete' WHEN error_text IS NULL THEN 'bad_body'
                         ELSE 'error' END) FILTER (page_no = stop_page), 'missing_page') AS status,
       stop_page,
       coalesce(sum(len(records)) FILTER (is_good AND page_no BETWEEN 0 AND stop_page), 0)::BIGINT
           AS records_read,
       count(*) FILTER (page_no > stop_page) AS stray_pages
FROM stops JOIN parsed_pages USING (client, endpoint, request_key)
GROUP BY client, endpoint, request_key, stop_page
