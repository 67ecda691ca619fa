SELECT *
FROM {{language_popularity}}
