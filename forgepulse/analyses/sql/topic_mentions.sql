SELECT year, repo_name, language, lower(item) AS topic
FROM (SELECT year, repo_name, language, unnest(topics) AS item FROM {{analysed_events}})
WHERE item <> ''
