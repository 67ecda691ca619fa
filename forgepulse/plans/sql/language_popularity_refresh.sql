WITH counted AS (
    SELECT year, language, false AS is_late FROM {{analysed_events}}
    UNION ALL
    SELECT year, language, true
    FROM {{latest_deliveries}}
    WHERE is_clean AND event_id NOT IN (SELECT id FROM repo_events)
)
SELECT year, language, count(*) AS event_count,
       dense_rank() OVER (PARTITION BY year ORDER BY count(*) DESC)::INT AS rank,
       bool_or(bool_or(is_late)) OVER (PARTITION BY year) AS refreshed
FROM counted
GROUP BY year, language
QUALIFY rank <= 20
