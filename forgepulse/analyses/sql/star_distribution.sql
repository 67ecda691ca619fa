SELECT language, count(*) AS repo_count,
       round(100 * sum(max_stars) / count(max_stars)) / 100 AS avg_stars,
       quantile_disc(max_stars, 0.5) AS median_stars, max(max_stars) AS max_stars,
       sum(max_stars)::BIGINT AS total_stars, round(stddev_samp(max_stars), 2) AS stddev_stars
FROM {{repository_metrics}}
GROUP BY language
ORDER BY total_stars DESC NULLS LAST, language
