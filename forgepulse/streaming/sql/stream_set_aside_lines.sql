SELECT file_name,
       CASE WHEN NOT is_object THEN 'malformed'
            WHEN event_time IS NULL THEN 'no_time'
            WHEN event_time < archive_hour THEN 'late'
            ELSE 'future' END AS reason,
       count(*) AS line_count
FROM {{archive_records}}
WHERE NOT is_blank AND NOT is_live
GROUP BY ALL
