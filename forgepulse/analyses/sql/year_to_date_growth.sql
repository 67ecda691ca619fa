WITH counts AS (
    SELECT year, language, count(*) AS n
    FROM {{analysed_events}}
    WHERE dayofyear(event_date) <= 119
    GROUP BY year, language
), compared AS (
    SELECT year, language, coalesce(this.n, 0) AS event_count,
           coalesce(prev.n, 0) AS prev_year_count
    FROM counts this
    FULL JOIN (SELECT year + 1 AS year, language, n FROM counts) prev USING (year, language)
)
SELECT *,
       round(10000 * (event_count - prev_year_count) / nullif(prev_year_count, 0))::BIGINT / 100
           AS growth_rate,
       event_count - prev_year_count AS absolute_change
FROM compared
WHERE year BETWEEN 2016 AND 2026
