SELECT client, endpoint, request_key, coalesce(status, 'missing_page') AS status,
       coalesce(stop_page, 0) AS stop_page, coalesce(records_read, 0) AS records_read
FROM (SELECT client, 'workspaces' AS endpoint, 'all' AS request_key
      FROM tenants WHERE list_contains(services, 'bi')
      UNION ALL
      SELECT client, 'users', 'all' FROM tenants WHERE list_contains(services, 'directory')
      UNION ALL
      (SELECT client, endpoint, request_key FROM api_pages WHERE endpoint = 'activities'
       UNION
       SELECT client, 'activities', activity_date::VARCHAR FROM missing_activity_dates))
LEFT JOIN page_chain_audit USING (client, endpoint, request_key)
