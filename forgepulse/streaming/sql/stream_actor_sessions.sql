WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY username ORDER BY event_time) AS gap
    FROM {{archive_records}}
    WHERE is_live AND username IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY username ORDER BY event_time) AS session
    FROM gaps
)
SELECT username, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS event_count, count(*) FILTER (event_type = 'PushEvent') AS pushes,
       count(DISTINCT repo_name) AS repos
FROM numbered
GROUP BY username, session
