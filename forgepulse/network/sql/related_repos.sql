WITH audiences AS (
    SELECT repo_name, username, count(*) OVER (PARTITION BY repo_name) AS size
    FROM {{analysed_events}}
    WHERE NOT ends_with(username, '[bot]')
    GROUP BY repo_name, username
), pairs AS (
    SELECT a.repo_name, b.repo_name AS related_name, count(*) AS shared_users,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a
    JOIN audiences b ON a.username = b.username AND a.repo_name <> b.repo_name
    GROUP BY a.repo_name, b.repo_name, a.size, b.size
    HAVING count(*) >= 2
)
SELECT repo_name,
       row_number() OVER (PARTITION BY repo_name ORDER BY similarity DESC, related_name)::INT
           AS position,
       related_name, shared_users, similarity
FROM pairs
QUALIFY position <= 10
