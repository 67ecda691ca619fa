WITH shown AS (
    SELECT year, row_number() OVER (PARTITION BY year ORDER BY rank, language)::INT AS position,
           language, event_count
    FROM {{language_popularity}}
    QUALIFY position <= 15 AND year = max(year) OVER ()
)
SELECT *, 100 * event_count / sum(event_count) OVER () AS share_pct
FROM shown
