WITH tags AS (
    SELECT repo_name, topic, count(*) OVER (PARTITION BY topic) AS size
    FROM {{topic_mentions}}
    GROUP BY repo_name, topic
)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS repo_count,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM tags a
JOIN tags b ON a.repo_name = b.repo_name AND a.topic < b.topic
GROUP BY a.topic, b.topic, a.size, b.size
HAVING count(*) >= 2
