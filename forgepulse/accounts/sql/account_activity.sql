WITH pages AS (
    SELECT username, coalesce(type, '') AS event_type
    FROM (SELECT DISTINCT * FROM account_events)
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY created_at DESC NULLS LAST, id) <= 100
)
SELECT username,
       row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, event_type)::INT
           AS position,
       event_type, count(*) AS count
FROM pages
GROUP BY username, event_type
QUALIFY position <= 10
