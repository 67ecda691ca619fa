WITH active AS (
    SELECT DISTINCT language, username, year,
           min(year) OVER (PARTITION BY language, username) AS cohort_year
    FROM {{analysed_events}}
    WHERE username IS NOT NULL
), grid AS (
    SELECT language, cohort_year, unnest(generate_series(cohort_year, 2026))::INT AS year,
           count(DISTINCT username) AS cohort_size
    FROM active
    GROUP BY language, cohort_year
)
SELECT language, cohort_year, year, cohort_size, count(username) AS active_users,
       100 * count(username) / cohort_size AS retention_pct
FROM grid LEFT JOIN active USING (language, cohort_year, year)
GROUP BY language, cohort_year, year, cohort_size
