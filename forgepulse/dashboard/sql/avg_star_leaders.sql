SELECT row_number() OVER (ORDER BY avg_stars DESC NULLS LAST, language)::INT AS position,
       language, avg_stars, median_stars
FROM {{star_distribution}}
QUALIFY position <= 15
