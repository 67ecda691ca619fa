WITH snapshots AS (
    SELECT DISTINCT id, repo.name AS repo_name, repo.language AS language, event_time
    FROM {{dated_events}}
    WHERE event_time IS NOT NULL AND repo.name IS NOT NULL AND repo.language IS NOT NULL
), changes AS (
    SELECT *, language IS DISTINCT FROM
              lag(language) OVER (PARTITION BY repo_name ORDER BY event_time, id) AS is_change
    FROM snapshots
), versions AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY repo_name ORDER BY event_time, id) AS run
    FROM changes
)
SELECT repo_name, run::INT AS version, language, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY repo_name ORDER BY run) AS valid_to,
       count(*) AS event_count
FROM versions
GROUP BY repo_name, run, language
