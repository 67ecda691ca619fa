SELECT (SELECT count(*) FROM {{analysed_events}}) AS events_processed,
       count(DISTINCT language) AS languages, count(DISTINCT year) AS years_covered
FROM {{language_popularity}}
