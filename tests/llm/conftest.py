import pytest

from tests.llm.corpora import make_prose, write_folder


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """Write a corpus with nulls in every column, empty and long texts, and duplicate rows and IDs."""
    # The insults and benchmark questions are synthetic test data.
    docs = [
        (1, make_prose(1, 10), "en", "src0"),
        (1, make_prose(1, 10), "en", "src0"),
        (2, make_prose(1, 10) + " Again.", "en", "src1"),
        (3, None, None, None),
        (4, "", "en", "src0"),
        (5, make_prose(5, 20_000), "de", None),
        (6, f"{make_prose(6, 3)} {make_prose('item', 2)}", "fr", "src12"),
        (7, "You stupid idiot.", "en", "src0"),
        (8, make_prose(8, 5), None, "src19"),
        (None, make_prose(9, 5), "es", "src0"),
    ]
    return write_folder(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=docs,
        labels=[
            (1, 1, 0),
            (7, 0, 1),
            (7, 0, 0),
            (8, None, None),
            (None, 1, 1),
            (99, 1, 1),
        ],
        benchmark=[
            (1, make_prose("item", 2)),
            (1, make_prose("item", 2)),
            (2, None),
            (None, ""),
        ],
        pages=[
            (1, None, None),
            (2, "", ""),
            (2, "", ""),
            (None, "http://example.net/", None),
        ],
    )
