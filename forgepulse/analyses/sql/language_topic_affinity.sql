WITH tagged AS (
    SELECT DISTINCT repo_name, language, topic FROM {{topic_mentions}}
), languages AS (
    SELECT language, count(*) AS language_repos, sum(count(*)) OVER () AS all_repos
    FROM {{repository_metrics}}
    GROUP BY language
), topics AS (
    SELECT topic, count(*) AS topic_repos FROM tagged GROUP BY topic
)
SELECT language, topic, repo_count, 100 * repo_count / language_repos AS language_pct,
       (repo_count / language_repos) / (topic_repos / all_repos) AS lift
FROM (SELECT language, topic, count(*) AS repo_count FROM tagged GROUP BY language, topic)
JOIN languages USING (language)
JOIN topics USING (topic)
WHERE repo_count >= 2
