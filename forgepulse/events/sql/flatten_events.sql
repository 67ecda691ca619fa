SELECT id AS event_id, type AS event_type, actor.login AS username, repo.name AS repo_name,
       repo.language AS language, repo.stars AS stars, repo.forks AS forks,
       repo.open_issues AS open_issues, repo.topics AS topics, created_at
FROM repo_events
