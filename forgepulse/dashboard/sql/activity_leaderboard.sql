SELECT row_number() OVER (ORDER BY activity_score DESC, repo_name, language)::INT AS position,
       * EXCLUDE (max_stars)
FROM {{activity_index}}
QUALIFY position <= 50
