SELECT language, count(*) AS count
FROM {{analysed_events}}
GROUP BY language
ORDER BY count DESC, language
