import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forgepulse.llm import glob_automaton
from forgepulse.llm.glob_automaton import NO_MATCH, GlobAutomaton
from forgepulse.llm.settings import PATTERN_RULES, SITE_RULES
from forgepulse.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    table,
    with_conflicting_columns,
)


def run_url_filter(spark, urls, rules=SITE_RULES + PATTERN_RULES, **options):
    pages_df = with_conflicting_columns(
        table(spark, [(url, "old") for url in urls], "url string, host string")
    )
    return apply_url_rules(pages_df, rules, **options)


@settings(deadline=None, database=None)
@given(
    st.integers(0, 130),
    st.lists(st.text("ab😀#*?", max_size=7), max_size=40),
    st.lists(st.text("abc😀🙃#*", max_size=8), max_size=20),
)
def test_automaton_matches_regex_across_machine_word_boundaries(padding, globs, texts):
    globs = ["z" * padding, *globs]
    patterns = [glob.replace("*", "[^#]*").replace("?", "[^#]") for glob in globs]
    expected = [
        next(
            (i for i, pattern in enumerate(patterns) if re.fullmatch(pattern, text)),
            NO_MATCH,
        )
        for text in texts
    ]
    assert GlobAutomaton(globs, "#").first_match(texts).tolist() == expected


def test_automaton_scales_without_backtracking_and_enforces_mask_size_limit(
    monkeypatch,
):
    globs = [f"site{i}.*" for i in range(3000)] + ["*a" * 80 + "b"]
    texts = [f"site{i}.org" for i in range(3000)] + ["a" * 5000, "a" * 5000 + "b"]
    assert GlobAutomaton(globs, "#").first_match(texts).tolist() == [
        *range(3000),
        NO_MATCH,
        3000,
    ]
    monkeypatch.setattr(glob_automaton, "MAX_MASK_BYTES", 1000)
    with pytest.raises(ValueError):
        GlobAutomaton(globs, "#")


def test_handles_hosts_subdomains_paths_and_malformed_urls(spark):
    long_path = "/en/" + "x" * 50_000
    cases = [
        ("http://a.example.net/fr/1", "a.example.net", "/fr/1", "net/", BLOCK),
        (
            "HTTP://Example.NET/en/1?q=/de/",
            "example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://example.net?x=/en/", "example.net", "", None, ALLOW),
        (
            "http://É.example.com/de/#a",
            "É.example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        ("http://example.org/a.net/", "example.org", "/a.net/", None, ALLOW),
        ("http://intranet/", "intranet", "/", None, ALLOW),
        (
            "x://casino.example.org/a://b",
            "casino.example.org",
            "/a://b",
            "*casino*",
            BLOCK,
        ),
        (
            "http://casino.example.org/fr/",
            "casino.example.org",
            "/fr/",
            "org/fr/",
            ALLOW,
        ),
        ("http://example.org/casino", "example.org", "/casino", None, ALLOW),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
        ("example.net/fr/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        *[(None, "", "", None, ALLOW)] * 2,
    ]
    result = run_url_filter(spark, [url for url, *_ in cases])
    assert result.select("url", "host", "path", "rule", "verdict").collect() == cases
    assert_extra_columns_preserved(result)


def test_block_wins_ties_and_unmatched_urls_use_default_verdict(spark):
    urls = ["http://user@example.org.:8080/"]
    tied_rules = [Rule(ALLOW, "example.or?"), Rule(BLOCK, "Example.org")]
    assert (
        run_url_filter(spark, urls, tied_rules, bare_hosts=True).first().verdict
        == BLOCK
    )
    assert run_url_filter(spark, urls, [], default=BLOCK).select(
        "rule", "verdict"
    ).first() == (None, BLOCK)
    assert run_url_filter(spark, []).collect() == []
