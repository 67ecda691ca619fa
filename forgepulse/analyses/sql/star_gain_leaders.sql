WITH yearly AS (
    SELECT repo_name, year, max(stars) AS stars
    FROM {{analysed_events}}
    WHERE stars IS NOT NULL
    GROUP BY repo_name, year
), gains AS (
    SELECT *, lag(year) OVER history AS prev_year, lag(stars) OVER history AS prev_stars,
           stars - lag(stars) OVER history AS star_gain
    FROM yearly
    WINDOW history AS (PARTITION BY repo_name ORDER BY year)
)
SELECT year,
       row_number() OVER (PARTITION BY year ORDER BY star_gain DESC, repo_name)::INT AS position,
       repo_name, stars, prev_year, prev_stars, star_gain
FROM gains
WHERE prev_year IS NOT NULL
QUALIFY position <= 100
