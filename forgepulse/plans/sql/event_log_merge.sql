WITH changes AS {{latest_deliveries}}
SELECT DISTINCT event_id, 'kept' AS action, event_type, repo_name, stars, created_at
FROM {{flatten_events}}
WHERE event_id NOT IN (SELECT event_id FROM changes)
UNION ALL
SELECT event_id,
       CASE WHEN event_id IN (SELECT id FROM repo_events) THEN 'replaced' ELSE 'inserted' END,
       event_type, repo_name, stars, created_at
FROM changes
