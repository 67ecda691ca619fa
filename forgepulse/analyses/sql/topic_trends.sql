SELECT year, topic, count(*) AS count,
       dense_rank() OVER (PARTITION BY year ORDER BY count(*) DESC)::INT AS rank
FROM {{topic_mentions}}
GROUP BY year, topic
QUALIFY rank <= 15
ORDER BY year, rank, topic
