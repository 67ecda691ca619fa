WITH shown AS (
    SELECT year, row_number() OVER (PARTITION BY year ORDER BY rank, topic)::INT AS position,
           topic, count
    FROM {{topic_trends}}
    QUALIFY position <= 12 AND year = max(year) OVER ()
)
SELECT *, 100 * count / sum(count) OVER () AS share_pct
FROM shown
