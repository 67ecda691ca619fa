"""Lexicon-based toxicity scoring and supervised tuning of the lexicon on labelled examples."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import iter_texts, iter_text_chunks
from forgepulse.llm.fingerprints import sketch
from forgepulse.llm.lexicon import STEM_WILDCARD, Lexicon, Matcher, fold, fold_term
from forgepulse.operators.ranking import top_n_per_group
from forgepulse.sources.storage import materialize, release

TOXICITY_THRESHOLD = 0.5
MAX_EXAMPLES = 500_000
MAX_TERMS = 100_000

# Priors: the odds that a word is abusive when it is and isn't listed in the lexicon, and the
# fraction of documents containing an abusive word that are toxic.
_LISTED_PRIOR_ODDS = 1000.0
_UNLISTED_PRIOR_ODDS = 0.001
_ABUSIVE_PRECISION = 0.95

# A fixed-length prefix serves as a language-independent stem (McNamee et al., "Addressing
# Morphological Variation in Alphabetic Languages", 2009).
_STEM_LENGTH = 5

_MIN_WEIGHT = 0.1
_THRESHOLD_STEP = 2 ** (1 / 4)


def toxicity_score(text: Column, lexicon: Lexicon = Lexicon()) -> Column:
    """Return a toxicity score in [0, 1) that equals 0.5 at the lexicon's threshold.

    Null text and text without lexicon terms score 0. The full text is scanned in a single pass,
    regardless of lexicon size.
    """
    return 1 - lexicon.threshold / (
        lexicon.threshold + _toxic_term_density(text, lexicon)
    )


def with_toxicity(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Add or replace a ``toxicity`` column with the :func:`toxicity_score` of each row's text.

    The score depends only on the text, so duplicate rows get the same score. Empty input returns
    an empty DataFrame.
    """
    return docs.withColumn("toxicity", toxicity_score(F.col("text"), lexicon))


def drop_toxic(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Keep documents that score below ``TOXICITY_THRESHOLD``, including all empty documents."""
    return docs.filter(toxicity_score(F.col("text"), lexicon) < TOXICITY_THRESHOLD)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Tune the ``base`` lexicon on documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Adds words and stems that predict the false negatives of ``base``. Only the ``max_terms`` most
    informative are added, which bounds the data sent to the executors. Documents that ``base``
    already flags do not count as evidence that their other words are abusive. Base terms that the
    labels contradict are pruned, and the threshold changes only if another gives clearly fewer
    errors.

    At most ``max_examples`` labels are sampled by id hash. The sample is small enough to broadcast,
    so joining it to the corpus never shuffles the corpus.

    Exact duplicates and most near-duplicates count once; otherwise all their words would look
    abusive. Null ids and labels are ignored, and conflicting labels resolve to toxic. Returns
    ``base`` unless there are both toxic and clean examples that contain words.
    """
    examples = materialize(_select_training_examples(docs, labels, max_examples))
    counts = materialize(_count_terms(examples, base))
    toxic, missed, clean = counts.agg(*map(F.sum, ("toxic", "missed", "clean"))).first()
    lexicon = base
    if toxic and clean:
        learned = (
            _learn_new_terms(counts, missed / (missed + clean), max_terms)
            if missed
            else {}
        )
        retained = _prune_base_terms(counts, toxic / (toxic + clean), base)
        lexicon = replace(base, weights=learned | retained)
        lexicon = replace(lexicon, threshold=_tune_threshold(examples, lexicon))
    release(examples, counts)
    return lexicon


def _toxic_term_density(text: Column, lexicon: Lexicon) -> Column:
    @F.arrow_udf("double")
    def lexicon_density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        for texts in batches:
            yield pa.array(
                [matcher.density(text) for text in iter_texts(texts)], pa.float64()
            )

    return lexicon_density(text)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``text, toxic`` rows, keeping one document per label and near-duplicate group."""
    labels_by_doc = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    doc_labels = labels_by_doc.agg((F.max("toxic") == 1).alias("toxic"))
    sample = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    dedup_key = F.array_min(sketch(F.col("text")))
    labelled = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .withColumn("family", dedup_key)
    )
    deduplicated = top_n_per_group(labelled, ["family", "toxic"], ["doc_id", "text"], 1)
    return deduplicated.select("text", "toxic")


def _count_terms(examples: DataFrame, base: Lexicon) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples containing each normalized word or stem.

    Returns one row per ``term``. ``missed`` counts the toxic examples that ``base`` fails to flag
    (false negatives).
    """

    def count_chunk(
        texts: pa.Array, toxic: bool, matcher: Matcher
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = defaultdict(Counter)
        for words in map(fold, iter_texts(texts)):
            missed = toxic and matcher.folded_density(words) < base.threshold
            doc_freqs[missed].update(_words_and_stems(words))
        for missed, counts in doc_freqs.items():
            term_arrays = pa.array(counts, pa.string()), pa.array(
                counts.values(), pa.int64()
            )
            flag_arrays = (pa.repeat(flag, len(counts)) for flag in (toxic, missed))
            yield pa.record_batch(
                [*term_arrays, *flag_arrays], ["term", "uses", "toxic", "missed"]
            )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(base)
        for batch in batches:
            labels = batch["toxic"].to_numpy(zero_copy_only=False)
            for label in set(labels.tolist()):
                for chunk in iter_text_chunks(batch["text"].filter(labels == label)):
                    yield from count_chunk(chunk, label, matcher)

    schema = "term string, uses bigint, toxic boolean, missed boolean"
    return (
        examples.mapInArrow(count_terms, schema)
        .groupBy("term")
        .agg(
            F.expr("sum(if(toxic, uses, 0)) AS toxic"),
            F.expr("sum(if(missed, uses, 0)) AS missed"),
            F.expr("sum(if(toxic, 0, uses)) AS clean"),
        )
    )


def _words_and_stems(words: list[str]) -> set[str]:
    unique_words = set(words)
    stems = {word[:_STEM_LENGTH] for word in unique_words if len(word) >= _STEM_LENGTH}
    return unique_words | {stem + STEM_WILDCARD for stem in stems}


def _log_likelihood_ratio(toxic_count: Column, base_rate: float) -> Column:
    """Return the log-likelihood ratio that a term is abusive.

    The null hypothesis is that documents containing the term are toxic at ``base_rate``.
    """
    toxic_evidence = math.log(max(_ABUSIVE_PRECISION, base_rate) / base_rate)
    clean_evidence = math.log(
        (1 - base_rate) / min(1 - _ABUSIVE_PRECISION, 1 - base_rate)
    )
    return toxic_count * toxic_evidence - F.col("clean") * clean_evidence


def _prune_base_terms(
    counts: DataFrame, base_rate: float, base: Lexicon
) -> dict[str, float]:
    """Return the normalized entries of ``base``, excluding terms too common in clean examples."""
    weights = {fold_term(term): weight for term, weight in base.weights.items()}
    is_benign = _log_likelihood_ratio(F.col("toxic"), base_rate) < -math.log(
        _LISTED_PRIOR_ODDS
    )
    pruned = {
        row.term
        for row in counts.filter(F.col("term").isin(*weights) & is_benign).collect()
    }
    return {term: weight for term, weight in weights.items() if term not in pruned}


def _learn_new_terms(
    counts: DataFrame, base_rate: float, max_terms: int
) -> dict[str, float]:
    """Learn terms from false negatives, weighted by the probability that they are abusive."""
    missed = F.col("missed")
    log_ratio = _log_likelihood_ratio(missed, base_rate)
    posterior = 1 / (1 + F.exp(-log_ratio) / _UNLISTED_PRIOR_ODDS)
    weighted = counts.withColumn(
        "weight", posterior * missed / (missed + F.col("clean"))
    )
    candidates = weighted.filter((missed > 1) & (F.col("weight") >= _MIN_WEIGHT))
    top_terms = candidates.orderBy(log_ratio.desc(), "term").limit(max_terms)
    return dict(top_terms.select("term", "weight").collect())


def _tune_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Select a threshold using the one-standard-error rule.

    Of the thresholds within one standard error of the minimum error count, returns the one closest
    to the current threshold.
    """
    ratio = _toxic_term_density(F.col("text"), lexicon) / lexicon.threshold
    binned = examples.select(
        F.floor(F.log(_THRESHOLD_STEP, ratio)).alias("step"), "toxic"
    )
    histogram = [
        row
        for row in binned.groupBy("step", "toxic").count().collect()
        if row.step is not None
    ]
    errors = {
        cutoff: sum(
            count for step, toxic, count in histogram if toxic != (step >= cutoff)
        )
        for cutoff in {
            0,
            *(row.step + offset for row in histogram for offset in (0, 1)),
        }
    }
    min_errors = min(errors.values())
    candidates = [
        c for c in sorted(errors) if errors[c] <= min_errors + math.sqrt(min_errors)
    ]
    return lexicon.threshold * _THRESHOLD_STEP ** min(candidates, key=abs)
