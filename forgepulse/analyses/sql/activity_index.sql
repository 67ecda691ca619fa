SELECT repo_name, language, total_events, distinct_event_types, years_active, max_stars,
       total_events * distinct_event_types * years_active AS activity_score
FROM {{repository_metrics}}
ORDER BY activity_score DESC, repo_name, language
LIMIT 100
