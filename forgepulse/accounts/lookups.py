"""Derive the outcome of each account lookup from the raw responses to its three API calls."""

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse import schemas
from forgepulse.accounts.profiles import TOP_N, NOT_AVAILABLE
from forgepulse.functions.arrays import array_sum, array_mode
from forgepulse.functions.strict_json import parse_document
from forgepulse.functions.text import strip

_OK = HTTPStatus.OK.value


def account_lookup_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per lookup with its status and, on success, a profile summary.

    An unknown user maps to 404. A 403 on the user call, which is how the site signals rate
    limiting, maps to 429. A missing response or malformed body maps to 500. A non-200 repository or
    event call only yields an empty list. Each row holds a complete lookup, so no shuffle is needed.
    """
    body_schemas = {
        "user": f"struct<{schemas.ACCOUNT_USER}>",
        "repos": f"array<struct<{schemas.LISTED_REPO}>>",
        "events": f"array<struct<{schemas.LISTED_EVENT}>>",
    }
    parsed = responses
    for endpoint, data_type in body_schemas.items():
        body = F.when(F.col(f"{endpoint}_status") == _OK, F.col(f"{endpoint}_body"))
        parsed = parsed.withColumn(endpoint, parse_document(body, data_type))
    normalized = parsed.withColumns(
        {"repos": _response_items("repos"), "events": _response_items("events")}
    )
    succeeded = F.col("status") == _OK
    return normalized.withColumn("status", _status()).select(
        "lookup_id",
        "status",
        *(
            F.when(succeeded, value).alias(name)
            for name, value in _summary_columns().items()
        ),
    )


def _response_items(endpoint: str) -> Column:
    """Return the response items: empty for a non-200 status, null if missing or malformed."""
    is_valid = F.forall(endpoint, lambda item: item.isNotNull())
    return F.when(F.col(f"{endpoint}_status") != _OK, F.array()).when(
        is_valid, F.col(endpoint)
    )


def _status() -> Column:
    user_status = F.col("user_status")
    is_invalid = (
        F.col("user").isNull() | F.col("repos").isNull() | F.col("events").isNull()
    )
    return (
        F.when(user_status == HTTPStatus.NOT_FOUND.value, HTTPStatus.NOT_FOUND.value)
        .when(
            user_status == HTTPStatus.FORBIDDEN.value,
            HTTPStatus.TOO_MANY_REQUESTS.value,
        )
        .when(is_invalid, HTTPStatus.INTERNAL_SERVER_ERROR.value)
        .otherwise(_OK)
    )


def _summary_columns() -> dict[str, Column]:
    def empty_if_null(text: Column) -> Column:
        return F.coalesce(text, F.lit(""))

    languages = F.filter("repos.language", lambda language: language != "")
    event_types = F.transform("events.type", empty_if_null)
    return {
        "username": F.coalesce("user.login", strip(F.col("typed_name"))),
        "total_stars": array_sum(F.col("repos.stargazers_count")),
        "total_forks": array_sum(F.col("repos.forks_count")),
        "languages_used": F.array_size(F.array_distinct(languages)).cast("bigint"),
        "favorite_language": F.coalesce(array_mode(languages), F.lit(NOT_AVAILABLE)),
        "primary_activity": F.coalesce(array_mode(event_types), F.lit(NOT_AVAILABLE)),
        "top_repo_names": F.transform(
            F.slice("repos.full_name", 1, TOP_N), empty_if_null
        ),
    }
