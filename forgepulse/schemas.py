"""Input schemas as DDL strings. Explicit schemas avoid an extra scan for schema inference."""

EVENT = """
    id string,
    type string,
    actor struct<id: bigint, login: string, avatar_url: string>,
    repo struct<
        id: bigint, name: string, url: string, description: string, language: string,
        stars: bigint, forks: bigint, size_kb: bigint, topics: array<string>, is_fork: boolean,
        has_wiki: boolean, has_issues: boolean, open_issues: bigint, license: string
    >,
    payload struct<action: string, size: bigint, distinct_size: bigint>,
    public boolean,
    created_at string
"""

# The event fields used by the analyses. Spark prunes nested fields automatically for Parquet but
# not for JSON, so jobs that don't store full events parse with this schema.
ANALYSED_EVENT = """
    id string,
    type string,
    actor struct<login: string>,
    repo struct<
        name: string, language: string, stars: bigint, forks: bigint, topics: array<string>,
        open_issues: bigint
    >,
    payload struct<size: bigint>,
    created_at string
"""

ARCHIVE_LINE = "line_id bigint, file_name string, line_text string"

ACCOUNT_USER = """
    login string, name string, avatar_url string, bio string, location string, company string,
    public_repos bigint, followers bigint, following bigint, created_at string
"""

LISTED_REPO = """
    full_name string, language string, stargazers_count bigint, forks_count bigint,
    description string, topics array<string>
"""

LISTED_EVENT = "id string, type string, created_at string"

LOOKUP_REPLY = """
    lookup_id bigint, typed_name string, requested_at timestamp_ntz,
    user_status int, user_body string,
    repos_status int, repos_body string,
    events_status int, events_body string
"""

TABLES = {
    "repo_events": EVENT,
    "archive_lines": ARCHIVE_LINE,
    "account_users": ACCOUNT_USER,
    "account_repos": f"username string, {LISTED_REPO}",
    "account_events": f"username string, {LISTED_EVENT}",
    "lookup_replies": LOOKUP_REPLY,
    "language_weights": "year bigint, language string, weight double",
    "year_weights": "year bigint, weight double, days int",
    "type_weights": "type string, weight double",
    "topic_vocabulary": "scope string, key string, topics array<string>",
}
