SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS event_count,
       coalesce(sum(commits), 0)::BIGINT AS commits
FROM {{archive_records}}
WHERE is_live
GROUP BY ALL
