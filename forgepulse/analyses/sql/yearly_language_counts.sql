SELECT year, language, count(*) AS event_count
FROM {{analysed_events}}
GROUP BY year, language
