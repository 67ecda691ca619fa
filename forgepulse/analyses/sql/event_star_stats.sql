SELECT language, avg(stars) AS avg_stars, stddev_pop(stars) AS std_dev, max(stars) AS max_stars
FROM {{analysed_events}}
GROUP BY language
