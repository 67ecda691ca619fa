SELECT repo_name, max(stars) AS stars
FROM {{analysed_events}}
GROUP BY repo_name
ORDER BY 2 DESC NULLS LAST, repo_name
LIMIT 100
