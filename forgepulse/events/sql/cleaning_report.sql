SELECT total_records, clean_records, total_records - clean_records AS removed_records,
       round(1000 * removed_records / greatest(total_records, 1)) / 10 AS removed_pct
FROM (
    SELECT (SELECT count(*) FROM repo_events) AS total_records,
           (SELECT count(*) FROM {{analysed_events}}) AS clean_records
)
