WITH validated AS (
    SELECT id, year(event_date)::INT AS year,
           CASE WHEN repo.language IS NULL THEN 'no_language'
                WHEN created_at IS NULL THEN 'no_time'
                WHEN repo.name IS NULL THEN 'no_repo_name'
                WHEN event_date IS NULL THEN 'bad_time'
                WHEN year(event_date) NOT BETWEEN 2015 AND 2026 THEN 'year_out_of_range'
                ELSE 'stored' END AS outcome
    FROM {{dated_events}}
)
SELECT outcome, CASE WHEN outcome IN ('stored', 'year_out_of_range') THEN year END AS event_year,
       count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM validated
GROUP BY ALL
