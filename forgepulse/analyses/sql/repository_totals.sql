SELECT repo_name, language, max_stars, max_forks, total_events
FROM {{repository_metrics}}
