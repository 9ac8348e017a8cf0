SELECT client, entry_name, entry_value AS subscription_id,
       count(*) OVER (PARTITION BY entry_name) > 1 AS is_ambiguous
FROM subscription_registry JOIN tenants ON contains(entry_name, client)
WHERE contains(entry_name, 'sub') AND list_contains(services, 'cost')
