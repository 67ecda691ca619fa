WITH live AS (
    SELECT *
    FROM {{archive_records}}
    WHERE is_live AND username IS NOT NULL AND repo_name IS NOT NULL
)
SELECT fork.username, fork.repo_name, fork.event_time AS forked_at,
       min(request.event_time) AS pull_request_at
FROM live fork
LEFT JOIN live request
    ON request.event_type = 'PullRequestEvent'
   AND request.username = fork.username AND request.repo_name = fork.repo_name
   AND request.event_time BETWEEN fork.event_time AND fork.event_time + INTERVAL 24 HOUR
WHERE fork.event_type = 'ForkEvent'
GROUP BY ALL
