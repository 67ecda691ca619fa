SELECT username,
       row_number() OVER (PARTITION BY username ORDER BY count DESC, language)::INT AS position,
       language, count
FROM (
    SELECT username, language, count(*) AS count
    FROM {{repository_pages}}
    WHERE language <> ''
    GROUP BY username, language
)
QUALIFY position <= 10
