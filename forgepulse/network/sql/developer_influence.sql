WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT username AS source, split_part(repo_name, '/', 1) AS target
    FROM {{analysed_events}}
    WHERE source <> target
), accounts AS MATERIALIZED (
    SELECT username, count(*) FILTER (is_target) AS in_links,
           count(*) FILTER (NOT is_target) AS out_links, count(*) OVER () AS n
    FROM (
        SELECT unnest([source, target]) AS username, unnest([false, true]) AS is_target FROM links
    )
    GROUP BY username
), ranks AS (
    SELECT 0 AS iteration, *, 1 / n AS influence FROM accounts
    UNION ALL
    SELECT iteration + 1, username, in_links, out_links, n,
           0.15::DOUBLE / n + 0.85::DOUBLE * (
               coalesce(received, 0)
               + sum(CASE WHEN out_links = 0 THEN influence ELSE 0 END) OVER () / n
           )
    FROM ranks
    LEFT JOIN (
        SELECT target, sum(influence / out_links) AS received
        FROM ranks JOIN links ON source = username
        GROUP BY target
    ) ON target = username
    WHERE iteration < 20
)
SELECT username, in_links, out_links, influence
FROM ranks
WHERE iteration = 20
