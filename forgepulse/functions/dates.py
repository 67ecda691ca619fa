"""Date and timestamp parsing for untrusted strings.

Malformed input returns null instead of raising an error. Results are independent of ANSI mode and
the session time zone.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Spark's casts also accept forms such as "2020" and "2020-1-5", so validate the format first.
_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_ZONED_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})\z"
_ARCHIVE_NAME_PATTERN = r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})\.json\.gz\z"


def parse_date_prefix(text: Column) -> Column:
    """Parse the leading ``YYYY-MM-DD`` date in ``text``, ignoring any UTC offset."""
    return F.when(text.rlike(_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM:SS`` timestamp followed by ``Z``, ``+HH:MM`` or ``-HH:MM``."""
    return F.when(text.rlike(_ZONED_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def archive_hour(file_name: Column) -> Column:
    """Parse the UTC hour from an archive file name of the form ``YYYY-MM-DD-H.json.gz``."""
    timestamp_str = F.regexp_replace(file_name, _ARCHIVE_NAME_PATTERN, "$1T$2:00:00Z")
    return F.when(
        file_name.rlike(_ARCHIVE_NAME_PATTERN), timestamp_str.try_cast("timestamp")
    )


def utc_year_start(year: int) -> Column:
    """Return the timestamp for the start of ``year`` in UTC."""
    return F.lit(datetime(year, 1, 1, tzinfo=timezone.utc))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the epoch-based index of the fixed-width bucket containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def add_seconds(timestamp: Column, seconds: Column | int) -> Column:
    """Add elapsed seconds to ``timestamp``, unaffected by daylight saving transitions."""
    return F.timestamp_seconds(F.unix_seconds(timestamp) + seconds)
