WITH people AS (
    SELECT repo_name, username, count(*) AS made
    FROM {{analysed_events}}
    WHERE event_type IN ('PushEvent', 'PullRequestEvent') AND username IS NOT NULL
    GROUP BY repo_name, username
), ranked AS (
    SELECT *, row_number() OVER busiest AS place, sum(made) OVER busiest AS so_far,
           sum(made) OVER (PARTITION BY repo_name) AS total
    FROM people
    WINDOW busiest AS (PARTITION BY repo_name ORDER BY made DESC, username)
)
SELECT repo_name, sum(made)::BIGINT AS contributions, count(*) AS contributors,
       arg_min(username, place) AS top_contributor, 100 * max(made) / sum(made) AS top_share_pct,
       min(place) FILTER (2 * so_far > total) AS core_size
FROM ranked
GROUP BY repo_name
