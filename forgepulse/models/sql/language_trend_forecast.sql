WITH counts AS (
    SELECT * FROM {{yearly_language_counts}} WHERE year <= 2025
), grid AS (
    SELECT language, unnest(generate_series(2015, 2025)) AS year
    FROM (SELECT DISTINCT language FROM counts)
), lines AS (
    SELECT language, unnest(generate_series(2026, 2030))::INT AS future,
           regr_slope(coalesce(event_count, 0), year - 2020) AS slope,
           regr_intercept(coalesce(event_count, 0), year - 2020) AS intercept
    FROM grid LEFT JOIN counts USING (language, year)
    GROUP BY language
)
SELECT language, future AS year, slope,
       greatest(intercept + slope * (future - 2020), 0) AS predicted_events
FROM lines
