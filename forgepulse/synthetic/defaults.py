"""Default profile for generating a synthetic log without any weight tables.

The weights come from simple rules that give the analyses trends to detect. They do not model any
real site.
"""

import calendar

from pyspark.sql import SparkSession

from forgepulse import schemas
from forgepulse.events.cleaning import DAYS_IN_LAST_YEAR, FIRST_YEAR, LAST_YEAR
from forgepulse.synthetic.weights import Profile

YEARLY_GROWTH = 1.15

# Each list is ordered from most to least common; the weight of the k-th entry is 1 / k.
LANGUAGES_BY_YEAR = {
    FIRST_YEAR: ("Java", "JavaScript", "C", "PHP", "Python", "Perl", "Ruby", "Go"),
    LAST_YEAR: ("Python", "TypeScript", "Go", "Rust", "JavaScript", "Java", "C", "Zig"),
}
EVENT_TYPES = (
    "PushEvent",
    "WatchEvent",
    "CreateEvent",
    "PullRequestEvent",
    "IssueCommentEvent",
    "ForkEvent",
    "IssuesEvent",
    "DeleteEvent",
)
GENERIC_TOPICS = ("library", "tooling", "tutorial", "benchmark", "template", "plugin")


def default_profile(spark: SparkSession) -> Profile:
    """Build a profile with steady activity growth and gradually shifting language popularity."""
    years = range(FIRST_YEAR, LAST_YEAR + 1)
    languages = sorted({name for names in LANGUAGES_BY_YEAR.values() for name in names})
    rows = {
        "year_weights": [
            (
                year,
                YEARLY_GROWTH ** (year - FIRST_YEAR) * _days_in_year(year),
                _days_in_year(year),
            )
            for year in years
        ],
        "language_weights": [
            (year, name, 1 / rank)
            for year, names in LANGUAGES_BY_YEAR.items()
            for rank, name in enumerate(names, 1)
        ],
        "type_weights": [(name, 1 / rank) for rank, name in enumerate(EVENT_TYPES, 1)],
        "topic_vocabulary": [
            ("generic", "", list(GENERIC_TOPICS)),
            *(("language", name, _build_topics(name.lower())) for name in languages),
            *(("year", str(year), _build_topics(f"trend{year}")) for year in years),
        ],
    }
    tables = {
        name: spark.createDataFrame(rows[name], schemas.TABLES[name]) for name in rows
    }
    return Profile(**tables)


def _days_in_year(year: int) -> int:
    return DAYS_IN_LAST_YEAR if year == LAST_YEAR else 365 + calendar.isleap(year)


def _build_topics(prefix: str) -> list[str]:
    return [f"{prefix}-{topic}" for topic in GENERIC_TOPICS]
