SELECT DISTINCT * EXCLUDE (forks, open_issues, topics)
FROM {{clean_events}}
