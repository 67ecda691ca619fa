WITH totals AS (
    SELECT username, sum(stargazers_count) AS stars, sum(forks_count) AS forks,
           count(DISTINCT nullif(language, '')) AS languages
    FROM {{repository_pages}}
    GROUP BY username
)
SELECT username, coalesce(stars, 0)::BIGINT AS total_stars,
       coalesce(forks, 0)::BIGINT AS total_forks,
       coalesce(language, 'N/A') AS favorite_language,
       coalesce(event_type, 'N/A') AS primary_activity,
       coalesce(languages, 0) AS languages_used
FROM totals
LEFT JOIN (SELECT username, language FROM {{account_languages}} WHERE position = 1) USING (username)
FULL JOIN (SELECT username, event_type FROM {{account_activity}} WHERE position = 1)
    USING (username)
