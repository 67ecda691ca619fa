WITH growth AS {{yoy_growth}}
SELECT year, row_number() OVER (ORDER BY growth_rate DESC, language)::INT AS position,
       language, event_count, growth_rate, growth_rate >= 0 AS is_growing
FROM growth
WHERE year = (SELECT coalesce(max(year) FILTER (year = 2025), max(year)) FROM growth)
QUALIFY position <= 15
