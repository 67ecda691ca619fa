"""Production settings for running the queries and the corpus pipeline on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.llm.lexicon import Lexicon
from forgepulse.llm.mixing import MixtureLevel
from forgepulse.llm.tables import read_corpus_table
from forgepulse.llm.toxicity import learn_lexicon
from forgepulse.llm.url_filter import ALLOW, BLOCK, Rule

NUM_SHARDS = 16
LABEL_FOLDS = 5

# Site-specific rules, which take precedence over the pattern rules below.
SITE_RULES = (
    Rule(BLOCK, "net", "/", priority=1),
    Rule(ALLOW, "example.net", "/en/", priority=1),
    Rule(BLOCK, "example.com", "/de/", priority=1),
    Rule(ALLOW, "org", "/fr/", priority=1),
)

# Hosts and paths typical of gambling, pornography, drug spam, advertising and login pages.
PATTERN_RULES = (
    *(
        Rule(BLOCK, host)
        for host in ("*casino*", "*poker*", "*betting*", "*-bets.*", "bets-*")
    ),
    *(Rule(BLOCK, host) for host in ("*porn*", "xxx", "xxx*.*", "adult-*", "*viagra*")),
    *(
        Rule(BLOCK, host)
        for host in ("*-pills.*", "spam-*", "ads.*", "ads-*", "tracker.*")
    ),
    *(Rule(BLOCK, "*", path) for path in ("/wp-admin/", "/wp-login.php", "/cgi-bin/")),
)

# Sources by domain. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ("src10", "src11", "src12"),
    "encyclopedic": ("src13", "src14", "src15"),
    "forums": ("src16", "src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.45, "books": 0.2, "encyclopedic": 0.2, "forums": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.05
MAX_EPOCHS = 2


def domain() -> Column:
    """Map each document's ``source`` to its domain."""
    cases = [
        F.when(F.col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    ]
    return F.coalesce(*cases, F.lit("web"))


def mixture_levels() -> list[MixtureLevel]:
    """Return the mixture levels: weighted domains, weighted languages, then uniform sources."""
    return [
        MixtureLevel(domain(), DOMAIN_WEIGHTS),
        MixtureLevel(F.col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        MixtureLevel(F.col("source")),
    ]


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % LABEL_FOLDS == 0


def toxicity_lexicon(spark: SparkSession, docs: DataFrame, data_dir: str) -> Lexicon:
    """Fit the built-in lexicon to the labels in ``data_dir``, excluding the holdout set."""
    return learn_lexicon(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    )
