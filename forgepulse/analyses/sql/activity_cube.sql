SELECT grouping(year, language, event_type)::INT AS level, year, language, event_type,
       count(*) AS event_count, count(DISTINCT username) AS users,
       count(DISTINCT repo_name) AS repos, coalesce(sum(commits), 0)::BIGINT AS commits
FROM {{analysed_events}}
GROUP BY CUBE (year, language, event_type)
HAVING count(*) > 0
