SELECT *
FROM {{archive_records}}
WHERE event_id IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY event_id)
