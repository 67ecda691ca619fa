"""Shuffle-free URL filtering with wildcard allow and block rules.

All rules are compiled into one :class:`GlobAutomaton`, which scans each canonical URL once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import iter_texts, iter_text_chunks
from forgepulse.llm.expressions import ascii_lower, empty_if_null
from forgepulse.llm.glob_automaton import NO_MATCH, GlobAutomaton
from forgepulse.llm.rows import pack_rows, unpack_rows

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# This separator cannot occur in a host or a path, so no wildcard can match across the two.
_BARRIER = "#"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for paths starting with ``path`` on ``host`` and its subdomains.

    Both are globs, where ``*`` matches any sequence of characters and ``?`` matches exactly one.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or _BARRIER in self.name:
            raise ValueError(f"not a valid rule: {self}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def globs(self) -> tuple[str, str]:
        """Return the globs that match canonical URLs on the host itself and on its subdomains."""
        glob = f"{self.host.encode().lower().decode()}{_BARRIER}{self.path}*"
        return glob, f"*.{glob}"


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = ALLOW,
    bare_hosts: bool = False,
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the best matching ``rule`` and the ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. The path excludes the query and
    fragment. Both are empty if the URL is null or has no ``://``. With ``bare_hosts``, the user
    info, port and trailing dot are stripped from the host, as they could be used to bypass a rule.

    Matching rules are ranked by highest priority, then longest name, then block before allow. If
    none matches, ``rule`` is null and the verdict is ``default``. URLs are never truncated,
    duplicate rows are preserved, and existing columns with output names are overwritten. Empty
    input returns an empty DataFrame.
    """
    url = empty_if_null("url")
    host = ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    if bare_hosts:
        host = F.regexp_replace(
            F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
        )
    parsed = pack_rows(
        pages, host=host, path=F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    )
    best_match = _best_matching_rule(
        F.concat_ws(_BARRIER, "host", "path"), rules, default
    )
    classified = parsed.withColumn("winner", best_match).select("*", "winner.*")
    return unpack_rows(classified, "host", "path", "rule", "verdict")


def _best_matching_rule(
    canonical_url: Column, rules: Sequence[Rule], default: str
) -> Column:
    ranked = sorted(
        rules,
        key=lambda rule: (
            -rule.priority,
            -len(rule.name),
            rule.verdict != BLOCK,
            rule.name,
        ),
    )
    globs = [(glob, rule) for rule in ranked for glob in rule.globs()]
    automaton = GlobAutomaton([glob for glob, _ in globs], _BARRIER)
    outcomes = pa.array(
        [(None, default), *((rule.name, rule.verdict) for _, rule in globs)],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    @F.arrow_udf("rule string, verdict string")
    def match_rules(urls: pa.Array) -> pa.Array:
        matches = (
            automaton.first_match(list(iter_texts(chunk)))
            for chunk in iter_text_chunks(urls)
        )
        return pa.concat_arrays(
            [outcomes.take(indices - NO_MATCH) for indices in matches]
        )

    return match_rules(canonical_url)
