WITH RECURSIVE contributed AS MATERIALIZED (
    SELECT DISTINCT username, repo_name
    FROM {{analysed_events}}
    WHERE event_type IN ('PushEvent', 'PullRequestEvent') AND NOT ends_with(username, '[bot]')
), heard_of AS (
    SELECT username, username AS login FROM contributed
    UNION
    SELECT username, login
    FROM (
        SELECT repo_name, min(login) AS login
        FROM heard_of JOIN contributed USING (username)
        GROUP BY repo_name
    )
    JOIN contributed USING (repo_name)
    WHERE login < username
), members AS (
    SELECT username, min(login) AS group_id FROM heard_of GROUP BY username
), sizes AS (
    SELECT group_id, count(DISTINCT username) AS group_users,
           count(DISTINCT repo_name) AS group_repos
    FROM members JOIN contributed USING (username)
    GROUP BY group_id
)
SELECT username, group_id, group_users, group_repos
FROM members JOIN sizes USING (group_id)
