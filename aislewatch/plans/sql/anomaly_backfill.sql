FROM {{health_alerts}}
UNION ALL BY NAME SELECT 'deadlock' AS type, * FROM {{deadlocks}}
UNION ALL BY NAME SELECT 'livelock' AS type, * FROM {{livelocks}}
UNION ALL BY NAME SELECT 'previsione' AS type, * FROM {{prealerts}}
