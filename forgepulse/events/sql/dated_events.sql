-- The raw log with each row's written date and, if it can be read, its UTC time.
SELECT *,
       try_cast(regexp_extract(created_at, '^\d{4}-\d\d-\d\d') AS DATE) AS event_date,
       CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)')
            THEN make_timestamp(epoch_us(try_cast(created_at AS TIMESTAMPTZ))) END AS event_time
FROM repo_events
