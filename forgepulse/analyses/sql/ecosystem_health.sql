WITH languages AS (
    SELECT language, count(*) AS total_repos, sum(max_stars)::BIGINT AS total_stars,
           sum(max_forks)::BIGINT AS total_forks,
           round(100 * sum(max_topics) / count(max_topics)) / 100 AS avg_topics,
           sum(total_events)::BIGINT AS total_events,
           round(100 * sum(max_stars) / count(max_stars)) / 100 AS avg_stars_per_repo,
           round(100 * sum(max_forks) / count(max_forks)) / 100 AS avg_forks_per_repo
    FROM {{repository_metrics}}
    GROUP BY language
), metrics AS (
    SELECT language, unnest(range(5)) AS metric,
           unnest([total_repos, total_stars, total_forks, total_events, avg_topics]) AS amount
    FROM languages
), scores AS (
    SELECT language, sum(amount / best * 20 ORDER BY metric) FILTER (best > 0) AS score
    FROM (SELECT *, max(amount) OVER (PARTITION BY metric) AS best FROM metrics)
    GROUP BY language
)
SELECT languages.*, round_even(coalesce(score, 0) * 100, 0) / 100 AS health_score
FROM languages JOIN scores USING (language)
ORDER BY health_score DESC, language
