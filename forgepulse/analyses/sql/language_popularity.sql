SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY event_count DESC)::INT AS rank
FROM {{yearly_language_counts}}
QUALIFY rank <= 20
ORDER BY year, rank, language
