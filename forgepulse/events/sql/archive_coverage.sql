WITH records AS (
    SELECT *,
           event_id IS NOT NULL AND line_id > min(line_id) OVER (PARTITION BY event_id) AS repeated
    FROM {{archive_records}}
), hours AS (
    SELECT unnest(generate_series(min(archive_hour), max(archive_hour), INTERVAL 1 HOUR))
               AS archive_hour
    FROM records
)
SELECT archive_hour, count(line_id) > 0 AS present, count(line_id) AS lines,
       count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (NOT is_blank AND NOT is_object) AS malformed_lines,
       count(*) FILTER (is_clean) AS clean_events,
       count(*) FILTER (is_object AND NOT is_clean) AS unusable_events,
       count(*) FILTER (repeated) AS repeated_events
FROM hours LEFT JOIN records USING (archive_hour)
GROUP BY archive_hour
