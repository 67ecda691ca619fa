WITH counts AS (
    SELECT date_trunc('month', event_date)::DATE AS month, language, count(*) AS n
    FROM {{analysed_events}}
    GROUP BY ALL
), grid AS (
    SELECT language,
           unnest((
               SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM counts
           ))::DATE AS month
    FROM (SELECT DISTINCT language FROM counts)
), series AS (
    SELECT month, language, coalesce(n, 0) AS event_count
    FROM grid LEFT JOIN counts USING (month, language)
)
SELECT *, 100 * event_count / nullif(sum(event_count) OVER (PARTITION BY month), 0) AS share_pct,
       avg(event_count) OVER (PARTITION BY language ORDER BY month ROWS 11 PRECEDING) AS moving_avg
FROM series
