SELECT username, position, full_name AS name, coalesce(language, 'N/A') AS language,
       coalesce(stargazers_count, 0) AS stars, coalesce(forks_count, 0) AS forks,
       coalesce(substring(description, 1, 100), '') AS description,
       coalesce(topics[1:5], []) AS topics
FROM {{repository_pages}}
WHERE position <= 10
