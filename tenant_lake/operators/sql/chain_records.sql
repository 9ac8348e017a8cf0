-- The records of complete chains, numbered across their pages.
SELECT client, endpoint, request_key, record,
       row_number() OVER (PARTITION BY client, endpoint, request_key ORDER BY page_no, n) - 1 AS pos
FROM (SELECT client, endpoint, request_key, page_no, unnest(records) AS record,
             generate_subscripts(records, 1) AS n
      FROM parsed_pages JOIN page_chain_audit USING (client, endpoint, request_key)
      WHERE status = 'complete' AND page_no BETWEEN 0 AND stop_page)
