WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY username, language) AS language_events,
           count(*) OVER (PARTITION BY username, event_type) AS type_events
    FROM {{analysed_events}}
)
SELECT username, count(*) AS total_events, count(DISTINCT repo_name) AS repos_contributed,
       count(DISTINCT language) AS languages_used, count(DISTINCT year) AS years_active,
       max(stars) AS max_repo_stars,
       first(language ORDER BY language_events DESC, language) AS favorite_language,
       coalesce(
           first(event_type ORDER BY type_events DESC, event_type) FILTER (event_type IS NOT NULL),
           'Unknown'
       ) AS primary_activity
FROM counted
GROUP BY username
ORDER BY total_events DESC, username NULLS LAST
LIMIT 5000
