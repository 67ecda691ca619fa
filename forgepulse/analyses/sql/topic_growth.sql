WITH counts AS (
    SELECT year, topic, count(*) AS n FROM {{topic_mentions}} GROUP BY year, topic
), compared AS (
    SELECT year, topic, coalesce(this.n, 0) AS mentions, coalesce(prev.n, 0) AS prev_mentions,
           mentions - prev_mentions AS absolute_change
    FROM counts this
    FULL JOIN (SELECT year + 1 AS year, topic, n FROM counts) prev USING (year, topic)
)
SELECT year, CASE WHEN absolute_change > 0 THEN 'rising' ELSE 'falling' END AS direction,
       row_number() OVER (
           PARTITION BY year, absolute_change > 0 ORDER BY abs(absolute_change) DESC, topic
       )::INT AS position,
       topic, mentions, prev_mentions, absolute_change
FROM compared
WHERE absolute_change <> 0
  AND year IN (SELECT year FROM counts) AND year - 1 IN (SELECT year FROM counts)
QUALIFY position <= 15
