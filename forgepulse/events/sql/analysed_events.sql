-- Clean events with every column that an analysis reads.
SELECT id AS event_id, type AS event_type, actor.login AS username, repo.name AS repo_name,
       repo.language AS language, repo.stars AS stars, repo.forks AS forks,
       repo.open_issues AS open_issues, repo.topics AS topics, created_at,
       year(event_date)::INT AS year, event_date, payload.size AS commits
FROM {{dated_events}}
WHERE repo.name IS NOT NULL AND repo.language IS NOT NULL AND year(event_date) BETWEEN 2015 AND 2026
