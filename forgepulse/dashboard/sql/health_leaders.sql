SELECT row_number() OVER (ORDER BY health_score DESC, language)::INT AS position,
       language, health_score
FROM {{ecosystem_health}}
QUALIFY position <= 15
