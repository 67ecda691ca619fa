WITH sorted AS (
    SELECT language, max_stars AS x, count(*) OVER (PARTITION BY language) AS n,
           row_number() OVER (PARTITION BY language ORDER BY max_stars) AS i
    FROM {{repository_metrics}}
    WHERE max_stars >= 0
)
SELECT language, n AS repo_count, sum(x)::BIGINT AS total_stars,
       sum((2 * i - n - 1) * x) / nullif(n * sum(x), 0) AS gini,
       100 * sum(x) FILTER (i > n - ceil(n / 100)) / nullif(sum(x), 0) AS top_share_pct,
       [count(*) FILTER (x <= 10), count(*) FILTER (x BETWEEN 11 AND 100),
        count(*) FILTER (x BETWEEN 101 AND 1000), count(*) FILTER (x BETWEEN 1001 AND 10000),
        count(*) FILTER (x BETWEEN 10001 AND 50000), count(*) FILTER (x > 50000)] AS tier_counts
FROM sorted
GROUP BY language, n
