WITH repos AS (
    SELECT year, language, max(stars) AS stars, max(forks) AS forks, max(len(topics)) AS topics,
           count(*) AS events
    FROM {{analysed_events}}
    GROUP BY year, language, repo_name
), metrics AS (
    SELECT year, language, unnest(range(5)) AS metric,
           unnest([count(*), sum(stars), sum(forks), sum(events),
                   round(100 * sum(topics) / count(topics)) / 100]) AS amount
    FROM repos
    GROUP BY year, language
), scores AS (
    SELECT year, language,
           round_even(
               coalesce(sum(amount / best * 20 ORDER BY metric) FILTER (best > 0), 0) * 100, 0
           ) / 100 AS health_score
    FROM (SELECT *, max(amount) OVER (PARTITION BY year, metric) AS best FROM metrics)
    GROUP BY year, language
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY health_score DESC)::INT AS rank
    FROM scores
)
SELECT this.*, prev.rank AS prev_rank
FROM ranked this
LEFT JOIN ranked prev ON prev.language = this.language AND prev.year = this.year - 1
