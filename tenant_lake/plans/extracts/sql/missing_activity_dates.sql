SELECT client, activity_date FROM activity_refetch_plan WHERE reason = 'missing'
