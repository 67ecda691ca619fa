WITH pool AS (
    SELECT row_number() OVER (ORDER BY health_score DESC, language)::INT AS position, *,
           round(100 * avg_topics) AS topic_hundredths
    FROM {{ecosystem_health}}
    QUALIFY position <= 15
)
SELECT position, language,
       round(1000 * total_repos / nullif(max(total_repos) OVER (), 0)) / 10 AS repos_pct,
       round(1000 * total_stars / nullif(max(total_stars) OVER (), 0)) / 10 AS stars_pct,
       round(1000 * total_forks / nullif(max(total_forks) OVER (), 0)) / 10 AS forks_pct,
       round(1000 * total_events / nullif(max(total_events) OVER (), 0)) / 10 AS activity_pct,
       round(1000 * topic_hundredths / nullif(max(topic_hundredths) OVER (), 0)) / 10 AS topics_pct
FROM pool
QUALIFY position <= 5
