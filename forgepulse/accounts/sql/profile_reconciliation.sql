WITH owned AS (
    SELECT *, count(*) OVER (PARTITION BY username, language) AS uses
    FROM (SELECT DISTINCT username, full_name, language FROM account_repos)
), logged AS (
    SELECT events.username, events.language, owned.full_name,
           count(*) OVER (PARTITION BY events.username, events.language) AS uses
    FROM {{analysed_events}} events
    LEFT JOIN owned ON owned.username = events.username AND owned.full_name = events.repo_name
), ownership AS (
    SELECT username, count(*) AS repos,
           first(language ORDER BY uses DESC, language) FILTER (language <> '') AS owned_language
    FROM owned
    GROUP BY username
), activity AS (
    SELECT username, count(*) AS events, count(full_name) AS own_events,
           first(language ORDER BY uses DESC, language) FILTER (language <> '') AS log_language
    FROM logged
    GROUP BY username
)
SELECT username, coalesce(repos, 0) AS owned_repos, owned_language,
       coalesce(events, 0) AS log_events, coalesce(own_events, 0) AS own_repo_events, log_language,
       owned_language = log_language AS same_language
FROM (SELECT login AS username FROM account_users)
LEFT JOIN ownership USING (username)
LEFT JOIN activity USING (username)
