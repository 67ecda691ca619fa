"""Toxicity filter tests. The insults and their obfuscated spellings are synthetic test data."""

import pytest

from forgepulse.llm.lexicon import PADDING_WORDS, Lexicon, Matcher, fold, fold_term
from forgepulse.llm.toxicity import drop_toxic, learn_lexicon, with_toxicity
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_prose,
    table,
    with_conflicting_columns,
)


def labels(spark, rows):
    return with_conflicting_columns(table(spark, rows, "doc_id bigint, toxic int"))


@pytest.mark.parametrize(
    "disguised",
    [
        "STUPID, Loser!",
        "5tup1d 10$3r",
        "$tupid$$$ @loser",
        "ѕtuріd lοsеr",
        "ｓｔｕｐｉｄ 𝐥𝐨𝐬𝐞𝐫",
        "stu\u200bpid_lo\xadser",
    ],
)
def test_normalizes_obfuscated_spellings(disguised):
    assert fold(disguised) == fold("stupid loser")


def test_normalization_preserves_numbers_and_accents():
    assert fold("455 Años") == ["455", "años"]


@pytest.mark.parametrize(
    "text, weight",
    [
        ("trash trash trash", 3),
        ("trashy ashtray", 0),
        ("the Trash-Can is trash", 1),
        ("shut\n up, utter trash", 7),
        ("utter trash can", 4),
    ],
)
def test_matches_whole_words_outside_exception_phrases(text, weight):
    matcher = Matcher(
        Lexicon({"trash": 1, "shut up": 2, "utter trash": 4}, ["trash can"])
    )
    assert matcher.density(text) == weight / (len(fold(text)) + PADDING_WORDS)
    assert Matcher(Lexicon({}, [])).density(text) == 0


@pytest.mark.parametrize(
    "text, weight",
    [
        ("clown cl0wns clownish", 3),
        ("clownface", 5),
        ("unclown clow", 0),
        ("clown fishes", 0),
    ],
)
def test_stem_matches_any_suffix_and_each_word_counts_once(text, weight):
    matcher = Matcher(Lexicon({"clown*": 1, "clownface": 5, "*": 9}, ["clown fish*"]))
    assert matcher.density(text) == weight / (len(fold(text)) + PADDING_WORDS)


def test_scoring_normalizes_by_length_and_handles_edge_case_rows(spark):
    long_text = make_prose(1, 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text} You idiot."),
        (4, long_text + " You idiot." * 1000),
        *[(None, "You idiot.")] * 2,
    ]
    docs_df = documents(spark, rows)
    scores = [row.toxicity for row in with_toxicity(docs_df).collect()]
    assert (
        scores[:2] == [0, 0]
        and 0 < scores[2] < 0.01
        and all(0.5 < s < 1 for s in scores[3:])
    )
    assert [row.doc_id for row in drop_toxic(docs_df).collect()] == [1, 2, 3]
    assert_extra_columns_preserved(drop_toxic(docs_df))


def test_training_adds_and_removes_terms_and_counts_duplicates_once(spark):
    duplicate_text = make_prose("copied", 20)
    examples = [(f"{make_prose(n, 5)} The trash was collected.", 0) for n in range(200)]
    examples += [
        (f"{make_prose(-n, 5)} The snarfle, the sn4rfle!", 1) for n in range(1, 20)
    ]
    examples += [(f"{duplicate_text} Snarfle snarfle", 1)] * 50
    docs_df = documents(spark, enumerate(text for text, _ in examples))
    label_rows = [
        *enumerate(toxic for _, toxic in examples),
        (None, 1),
        (0, None),
        (210, 0),
    ]
    weights = learn_lexicon(docs_df, labels(spark, label_rows)).weights
    default_terms = set(map(fold_term, Lexicon().weights))
    assert set(weights) == default_terms - {"trash"} | {fold_term("snarfle"), "snarf*"}


def test_learns_stem_from_variants_that_each_occur_once(spark):
    rows = [(n, make_prose(n, 5)) for n in range(100)]
    suffixes = ["e", "en", "er", "es", "ed", "ing", "ish", "ard"]
    rows += [
        (100 + n, f"{make_prose(-n - 1, 5)} Snarf{suffix}!")
        for n, suffix in enumerate(suffixes)
    ]
    labels_df = labels(spark, [(n, int(n >= 100)) for n, _ in rows])
    lexicon = learn_lexicon(documents(spark, rows), labels_df)
    unseen_df = documents(
        spark, [(1, "Snarfo, snarfiest of all!"), (2, "Snare, snarl and snack.")]
    )
    assert [row.doc_id for row in drop_toxic(unseen_df, lexicon).collect()] == [2]


def test_does_not_learn_words_that_cooccur_with_known_insult(spark):
    rows = [
        (n, make_prose(n, 5) + " The referee is an idiot." * (n >= 100))
        for n in range(120)
    ]
    labels_df = labels(spark, [(n, int(n >= 100)) for n, _ in rows])
    base_lexicon = Lexicon({"idiot": 2})
    assert (
        learn_lexicon(documents(spark, rows), labels_df, base_lexicon) == base_lexicon
    )


def test_training_tunes_threshold_and_is_noop_for_single_class(spark):
    rows = [
        (n, make_prose(n, 5) + " Shut up." * (9 if n % 2 else 3)) for n in range(40)
    ]
    docs_df = documents(spark, rows)
    base_lexicon = Lexicon({"shut up": 1})
    lexicon = learn_lexicon(
        docs_df, labels(spark, [(n, n % 2) for n in range(40)]), base_lexicon
    )
    assert [row.doc_id for row in drop_toxic(docs_df, lexicon).collect()] == list(
        range(0, 40, 2)
    )
    assert learn_lexicon(docs_df, labels(spark, [(1, 1)]), base_lexicon) == base_lexicon
