SELECT *
FROM {{yoy_growth_all_years}}
WHERE prev_year_count IS NOT NULL
ORDER BY year, growth_rate DESC, language
