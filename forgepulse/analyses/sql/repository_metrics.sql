SELECT repo_name, language, max(stars) AS max_stars, max(forks) AS max_forks,
       max(len(topics)) AS max_topics, count(*) AS total_events,
       count(DISTINCT event_type) AS distinct_event_types, count(DISTINCT year) AS years_active
FROM {{analysed_events}}
GROUP BY repo_name, language
