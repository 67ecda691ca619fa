WITH cards AS (
    SELECT username,
           list({name: name, language: language, stars: stars, forks: forks,
                 description: description, topics: topics} ORDER BY position) AS top_repos
    FROM {{account_top_repos}}
    GROUP BY username
), languages AS (
    SELECT username,
           list({language: language, count: count} ORDER BY position) AS language_breakdown
    FROM {{account_languages}}
    GROUP BY username
), activity AS (
    SELECT username,
           list({event_type: event_type, count: count} ORDER BY position) AS activity_breakdown
    FROM {{account_activity}}
    GROUP BY username
)
SELECT username, coalesce(name, '') AS name, coalesce(avatar_url, '') AS avatar_url,
       coalesce(bio, '') AS bio, coalesce(location, '') AS location,
       coalesce(company, '') AS company, coalesce(public_repos, 0) AS public_repos,
       coalesce(followers, 0) AS followers, coalesce("following", 0) AS "following",
       coalesce(created_at, '') AS created_at, coalesce(total_stars, 0) AS total_stars,
       coalesce(total_forks, 0) AS total_forks,
       coalesce(favorite_language, 'N/A') AS favorite_language,
       coalesce(primary_activity, 'N/A') AS primary_activity,
       coalesce(languages_used, 0) AS languages_used, coalesce(top_repos, []) AS top_repos,
       coalesce(language_breakdown, []) AS language_breakdown,
       coalesce(activity_breakdown, []) AS activity_breakdown
FROM (SELECT login AS username, * FROM account_users)
LEFT JOIN {{account_summary}} USING (username)
LEFT JOIN cards USING (username)
LEFT JOIN languages USING (username)
LEFT JOIN activity USING (username)
