"""Column helpers for logins, repository names and other strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BOT_SUFFIX = "[bot]"


def is_human_login(login: Column) -> Column:
    """Return whether ``login`` is non-null and doesn't belong to a bot."""
    return login.isNotNull() & ~login.endswith(BOT_SUFFIX)


def repo_owner(repo_name: Column) -> Column:
    """Extract the owner from ``owner/name``, or return the whole string if it has no slash."""
    return F.substring_index(repo_name, "/", 1)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or contains only whitespace."""
    return ~text.rlike(r"(?U)\S")


def strip(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` removes only spaces."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")
