"""Tests for URL filtering. All URLs are synthetic."""

import re
from random import Random

import pytest

from modelyard.llm.globs import GlobAutomaton, escape
from modelyard.llm.recipe import SITE_RULES
from modelyard.llm.url_filter import (
    SiteRule,
    canonicalize_url,
    drop_blocked,
    classify_urls,
)
from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns
from tests.support import to_multiset, get_executed_plan, create_df

GLOB_TO_REGEX = {
    "a": "a",
    "b": "b",
    "é": "é",
    "/": "/",
    "?": "[^/]",
    "*a": "[^/]*a",
    "**b": ".*b",
    "[a-c/]": "[a-c/]",
    r"\?": r"\?",
}


@pytest.mark.parametrize("n_patterns", [0, 1, 12, 300])
def test_glob_automaton_matches_regex_reference(n_patterns):
    rng = Random(n_patterns)
    texts = ["".join(rng.choices("aabbcé€/?", k=rng.randrange(9))) for _ in range(2000)]
    tokens = [
        rng.choices(list(GLOB_TO_REGEX), k=rng.randrange(7)) for _ in range(n_patterns)
    ]
    suffixes = rng.choices(
        [("", ""), ("*", "[^/]*"), ("/**", "/.*")], [8, 1, 1], k=n_patterns
    )
    patterns = [
        "".join(parts) + glob_suffix
        for parts, (glob_suffix, _) in zip(tokens, suffixes)
    ]
    regexes = [
        re.compile("".join(map(GLOB_TO_REGEX.get, parts)) + regex_suffix)
        for parts, (_, regex_suffix) in zip(tokens, suffixes)
    ]
    expected = [
        next((n for n, regex in enumerate(regexes) if regex.fullmatch(text)), -1)
        for text in texts
    ]
    assert (
        GlobAutomaton(patterns).first_match([text.encode() for text in texts]).tolist()
        == expected
    )


def test_pattern_can_span_multiple_machine_words():
    text = "[a]*?\\" * 50
    assert GlobAutomaton([escape(text)]).first_match(
        [text.encode(), text[1:].encode(), b""]
    ).tolist() == [0, -1, -1]


@pytest.mark.parametrize(
    "written, plain",
    [
        (b"", "/"),
        (b"jo:pw@Example.ORG.:8080", "example.org/"),
        (b"[::1]:80/a//b/./c", "[::1]/a/b/c"),
        (b"%65xample.org/../a/b/%2e%2E", "example.org/a/"),
        (rb"example.org\@other.org/", "example.org/@other.org/"),
        (b"example.org/100%/a+%C3%89%FF", "example.org/100%/a+é\ufffd"),
    ],
)
def test_canonicalizes_url_variants(written, plain):
    assert canonicalize_url(written).decode() == plain


CASES = {
    "https://A.Example.NET/en/1?x=/de/": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net#/en/": ("example.net", "", None, "block"),
    "http://example.net:80/": ("example.net:80", "/", None, "block"),
    "http://example.net:80/en/": ("example.net:80", "/en/", None, "allow"),
    "http://example.com/x/../%64E/": ("example.com", "/x/../%64E/", None, "block"),
    "http://casino.example.org/FR/": ("casino.example.org", "/FR/", None, "block"),
    "http://planet/a.net/": ("planet", "/a.net/", None, "allow"),
    "x://É.example.com/de/://org/fr/": (
        "É.example.com",
        "/de/://org/fr/",
        "example.com/de/",
        "block",
    ),
    "http://casino.example.org/fr/": ("casino.example.org", "/fr/", "org/fr/", "allow"),
    "http://m.free-bets.example.com": ("m.free-bets.example.com", "", None, "block"),
    "http://alphabets.example.com/casino": (
        "alphabets.example.com",
        "/casino",
        None,
        "allow",
    ),
    "http://casino@example.com/": ("casino@example.com", "/", None, "allow"),
    "http://example.xxx.:8080/": ("example.xxx.:8080", "/", None, "block"),
    "http://example.com//get/Setup.%45XE": (
        "example.com",
        "//get/Setup.%45XE",
        None,
        "block",
    ),
    "http://example.com/100%\n"
    + "a/" * 20_000
    + ".exe": (
        "example.com",
        "/100%\n" + "a/" * 20_000 + ".exe",
        None,
        "block",
    ),
    "example.net/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_longest_matching_rule_with_pattern_fallback(spark):
    pages_df = create_df(spark, "url string", zip([*CASES] * 2))
    rows = classify_urls(
        with_conflicting_columns(pages_df, "host", "verdict"), SITE_RULES
    ).collect()
    assert len(rows) == 2 * len(CASES) and preserves_conflicting_columns(rows)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == CASES
    allowed_df = drop_blocked(pages_df, SITE_RULES)
    assert to_multiset(allowed_df) == to_multiset(
        [(url,) for url, (*_, verdict) in CASES.items() if verdict == "allow"] * 2
    )
    assert get_executed_plan(allowed_df).count("ArrowEvalPython") == 1


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [SiteRule("allow", "a.org"), SiteRule("block", "org", "/b/")]
    assert (
        classify_urls(
            create_df(spark, "url string", [("http://a.org/b/",)]), rules, blocked=()
        )
        .first()
        .rule
        == "org/b/"
    )
