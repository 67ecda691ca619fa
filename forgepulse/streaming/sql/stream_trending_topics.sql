WITH items AS (
    SELECT date_trunc('hour', event_time) AS hour_start, unnest(topics) AS item
    FROM {{archive_records}}
    WHERE is_live
), windowed AS (
    SELECT hour_start - to_hours(unnest(range(6))) AS window_start, lower(item) AS topic
    FROM items
    WHERE item <> ''
)
SELECT window_start, topic, count(*) AS mentions,
       dense_rank() OVER (PARTITION BY window_start ORDER BY count(*) DESC)::INT AS rank
FROM windowed
GROUP BY window_start, topic
QUALIFY rank <= 15
