SELECT *,
       coalesce(round(10000 * (event_count - prev_year_count) / prev_year_count)::BIGINT / 100, 0)
           AS growth_rate,
       event_count - prev_year_count AS absolute_change
FROM (
    SELECT *, lag(event_count) OVER (PARTITION BY language ORDER BY year) AS prev_year_count
    FROM {{yearly_language_counts}}
)
