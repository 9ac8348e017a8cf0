SELECT client FROM page_chain_audit
WHERE endpoint = 'users' AND request_key = 'all' AND status = 'complete'
