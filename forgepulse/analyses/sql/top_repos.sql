SELECT *
FROM {{repository_totals}}
ORDER BY max_stars DESC NULLS LAST, repo_name, language
LIMIT 100
