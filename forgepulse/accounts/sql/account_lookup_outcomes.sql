WITH listings AS (
    SELECT lookup_id, unnest(['repos', 'events']) AS kind,
           unnest([repos_status, events_status]) AS status,
           unnest([repos_body, events_body]) AS body
    FROM lookup_replies
), parsed AS (
    SELECT lookup_id, kind,
           CASE WHEN status <> 200 THEN '[]'
                WHEN status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\[') THEN body
           END -> '$[*]' AS entries
    FROM listings
), entries AS (
    SELECT lookup_id, kind, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM parsed
), broken AS (
    SELECT lookup_id FROM parsed WHERE entries IS NULL
    UNION
    SELECT lookup_id FROM entries WHERE json_type(entry) IS DISTINCT FROM 'OBJECT'
), labelled AS (
    SELECT *, CASE WHEN kind = 'repos' THEN nullif(entry ->> 'language', '')
                   ELSE coalesce(entry ->> 'type', '') END AS label
    FROM entries
), summaries AS (
    SELECT lookup_id,
           sum(try_cast(entry ->> 'stargazers_count' AS BIGINT)) FILTER (kind = 'repos') AS stars,
           sum(try_cast(entry ->> 'forks_count' AS BIGINT)) FILTER (kind = 'repos') AS forks,
           count(DISTINCT label) FILTER (kind = 'repos') AS languages,
           first(label ORDER BY uses DESC, place) FILTER (kind = 'repos') AS language,
           first(label ORDER BY uses DESC, place) FILTER (kind = 'events') AS activity,
           list(coalesce(entry ->> 'full_name', '') ORDER BY place)
               FILTER (kind = 'repos' AND place <= 10) AS names
    FROM (SELECT *, count(label) OVER (PARTITION BY lookup_id, kind, label) AS uses FROM labelled)
    GROUP BY lookup_id
), outcomes AS (
    SELECT lookup_id, typed_name,
           CASE WHEN user_status = 200 AND json_valid(user_body)
                     AND regexp_matches(user_body, '^\s*\{') THEN user_body END AS account,
           CASE WHEN user_status = 404 THEN 404
                WHEN user_status = 403 THEN 429
                WHEN account IS NULL OR lookup_id IN (SELECT lookup_id FROM broken) THEN 500
                ELSE 200 END AS status
    FROM lookup_replies
), profiles AS (
    SELECT lookup_id, coalesce(account ->> 'login', trim(typed_name)) AS username,
           coalesce(stars, 0)::BIGINT AS total_stars, coalesce(forks, 0)::BIGINT AS total_forks,
           coalesce(languages, 0) AS languages_used, coalesce(language, 'N/A') AS favorite_language,
           coalesce(activity, 'N/A') AS primary_activity, coalesce(names, []) AS top_repo_names
    FROM outcomes LEFT JOIN summaries USING (lookup_id)
    WHERE status = 200
)
SELECT lookup_id, status, profiles.* EXCLUDE (lookup_id)
FROM outcomes LEFT JOIN profiles USING (lookup_id)
