SELECT repo.name AS repo_name, id AS event_id, event_time AS seen_at, repo.language AS language,
       repo.stars AS stars, repo.forks AS forks, repo.open_issues AS open_issues,
       repo.topics AS topics
FROM {{dated_events}}
WHERE repo.name IS NOT NULL AND year(event_time) BETWEEN 2015 AND 2026
QUALIFY row_number() OVER (PARTITION BY repo.name ORDER BY event_time DESC, id DESC) = 1
