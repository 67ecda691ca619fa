SELECT topic, count(*) AS count
FROM (SELECT unnest(topics) AS topic FROM {{analysed_events}})
GROUP BY topic
ORDER BY count DESC, topic NULLS FIRST
