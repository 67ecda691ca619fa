WITH checks AS (
    SELECT year(event_date)::INT AS year,
           unnest([
               {field: 'type', is_null: type IS NULL, is_empty: type = ''},
               {field: 'actor.login', is_null: actor.login IS NULL, is_empty: actor.login = ''},
               {field: 'repo.name', is_null: repo.name IS NULL, is_empty: repo.name = ''},
               {field: 'repo.language', is_null: repo.language IS NULL,
                is_empty: repo.language = ''},
               {field: 'repo.stars', is_null: repo.stars IS NULL, is_empty: false},
               {field: 'repo.forks', is_null: repo.forks IS NULL, is_empty: false},
               {field: 'repo.open_issues', is_null: repo.open_issues IS NULL, is_empty: false},
               {field: 'repo.topics', is_null: repo.topics IS NULL, is_empty: len(repo.topics) = 0},
               {field: 'created_at', is_null: created_at IS NULL, is_empty: created_at = ''}
           ], recursive := true)
    FROM {{dated_events}}
)
SELECT year, field, count(*) AS row_count, count(*) FILTER (is_null) AS null_count,
       count(*) FILTER (is_empty) AS empty_count,
       100 * count(*) FILTER (NOT is_null AND NOT is_empty) / count(*) AS filled_pct
FROM checks
GROUP BY year, field
