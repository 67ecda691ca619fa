"""Reference SQL definitions of the queries.

Each package stores them in its ``sql`` directory, in DuckDB's dialect. They are written for clarity
rather than speed, and the tests validate the Spark jobs against them.
"""

import re
from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_sql(name: str, *extra_roots: Path) -> bool:
    """Return whether ``<name>.sql`` exists. Approximate, model and randomised queries have none."""
    return _find_sql_file(name, extra_roots) is not None


def load_sql(name: str, *extra_roots: Path) -> str:
    """Return the statement in ``<name>.sql``, with each ``{{other}}`` expanded to a subquery."""
    path = _find_sql_file(name, extra_roots)
    if path is None:
        raise KeyError(f"no SQL definition named {name!r}")
    sql = path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql(match[1], *extra_roots)})", sql
    )


def _find_sql_file(name: str, extra_roots: tuple[Path, ...]) -> Path | None:
    roots = (_PACKAGE_ROOT, *extra_roots)
    return next(
        (path for root in roots for path in root.glob(f"*/sql/{name}.sql")), None
    )
