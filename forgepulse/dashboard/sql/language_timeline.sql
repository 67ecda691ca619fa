WITH cells AS (
    SELECT *, row_number() OVER (ORDER BY year, rank, language) AS met FROM {{language_popularity}}
), shown AS (
    SELECT row_number() OVER (ORDER BY min(met))::INT AS position, language
    FROM cells
    GROUP BY language
    QUALIFY position <= 10
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT year) FROM cells)) AS year FROM shown
)
SELECT position, language, year, coalesce(event_count, 0) AS event_count
FROM grid LEFT JOIN cells USING (language, year)
