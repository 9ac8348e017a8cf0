SELECT client, run_date, pos::BIGINT AS pos,
       CASE WHEN json_valid(doc) THEN regexp_replace(doc, '[\r\n]', ' ', 'g') ELSE doc END AS doc,
       CASE WHEN json_valid(doc) THEN 'stored' ELSE 'quarantined' END AS status
FROM workspace_lists
