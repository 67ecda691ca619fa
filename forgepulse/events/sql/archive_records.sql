-- Every archive line with its flat event. is_live marks events at most two hours behind their file.
WITH documents AS (
    SELECT line_id, file_name, regexp_full_match(line_text, '\s*') AS is_blank,
           strptime(file_name, '%Y-%m-%d-%H.json.gz') AS archive_hour,
           CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                THEN line_text END AS document
    FROM archive_lines
), fields AS (
    SELECT * EXCLUDE (document), document IS NOT NULL AS is_object,
           document ->> '$.id' AS event_id,
           document ->> '$.type' AS event_type,
           document ->> '$.actor.login' AS username,
           document ->> '$.repo.name' AS repo_name,
           document ->> '$.repo.language' AS language,
           try_cast(regexp_extract(document -> '$.repo.stars', '^-?\d+$') AS BIGINT) AS stars,
           try_cast(regexp_extract(document -> '$.repo.forks', '^-?\d+$') AS BIGINT) AS forks,
           try_cast(regexp_extract(document -> '$.payload.size', '^-?\d+$') AS BIGINT) AS commits,
           document ->> '$.repo.topics[*]' AS topics,
           document ->> '$.created_at' AS created_at
    FROM documents
), dated AS (
    SELECT *,
           year(try_cast(regexp_extract(created_at, '^\d{4}-\d\d-\d\d') AS DATE))::INT AS year,
           CASE WHEN regexp_full_match(
                    created_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)'
                )
                THEN make_timestamp(epoch_us(try_cast(created_at AS TIMESTAMPTZ))) END AS event_time
    FROM fields
)
SELECT *,
       (repo_name IS NOT NULL AND language IS NOT NULL AND year BETWEEN 2015 AND 2026)
           IS TRUE AS is_clean,
       (date_diff('hour', date_trunc('hour', event_time), archive_hour) BETWEEN 0 AND 2)
           IS TRUE AS is_live
FROM dated
