SELECT row_number() OVER (ORDER BY total_stars DESC NULLS LAST, language)::INT AS position,
       language, total_stars, round(total_stars / 100000) / 10 AS stars_millions
FROM {{star_distribution}}
QUALIFY position <= 15
