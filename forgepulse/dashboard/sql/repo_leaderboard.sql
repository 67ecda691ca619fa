SELECT row_number() OVER (ORDER BY max_stars DESC NULLS LAST, repo_name, language)::INT AS position,
       *
FROM {{repository_totals}}
QUALIFY position <= 50
