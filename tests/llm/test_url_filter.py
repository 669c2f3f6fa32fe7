"""Test the Shift-And matcher against fnmatch, and URL classification against known verdicts."""

import random
from fnmatch import fnmatchcase

import pytest

from debitwatch.llm.jobs import SITE_RULES
from debitwatch.llm.url_filter import (
    BLOCK,
    MAX_POSITIONS,
    GlobRule,
    ShiftAndMatcher,
    classify_urls,
)
from tests.llm.texts import create_dataframe, add_conflicting_columns


def run_url_filter(spark, urls):
    pages_df = add_conflicting_columns(
        create_dataframe(spark, enumerate(urls), "page_id long, url string"),
        "host",
        "RULE",
    )
    return classify_urls(pages_df, SITE_RULES).orderBy("page_id").collect()


def test_multiword_shift_and_matches_fnmatch():
    rng = random.Random(2)

    def random_string(alphabet, min_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, 6)))

    rules = [
        GlobRule(BLOCK, random_string("ab*?é", 2), random_string("ab*?é", 2))
        for _ in range(200)
    ]
    host_path_pairs = [
        (random_string("ab😀é", 0), random_string("ab😀é", 0)) for _ in range(3000)
    ]
    matcher = ShiftAndMatcher([rule.globs() for rule in rules])
    rule_indices = matcher.first_rule(
        [host.encode() + b"\xff" + path.encode() for host, path in host_path_pairs]
    )
    for (host, path), rule_index in zip(host_path_pairs, rule_indices):
        matches = [
            fnmatchcase(host, rule.host) and fnmatchcase(path, rule.path)
            for rule in rules
        ]
        assert rule_index == [*matches, True].index(True)
    assert len(set(rule_indices)) > 50


def test_longest_site_rule_takes_precedence(spark):
    expected = {
        "HTTP://A.Example.NET/en/x?q=/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://magnet/a.net/": ("magnet", "/a.net/", None, "allow"),
        "http://casino.example.org/fr/": (
            "casino.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://É.example.com#/de/": ("É.example.com", "", None, "allow"),
        "a?b://example.com/de/\n://c": (
            "example.com",
            "/de/\n://c",
            "example.com/de/",
            "block",
        ),
        "example.org/fr/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    results = run_url_filter(spark, list(expected))
    assert [(row.host, row.path, row.rule, row.verdict) for row in results] == list(
        expected.values()
    )


def test_glob_and_site_rules_match_canonicalized_urls(spark):
    expected = {
        "http://big-casino.example.com/": "*-casino.**",
        "http://roads.example.com/": None,
        "http://example.com/a/setup%2Eexe": "**.exe",
        "http://user@example.com.:80/en/../de/": "example.com/de/",
        "http://example.net": "net/",
        f"http://example.com/{'a' * 50_000}/login": "**/login",
    }
    results = run_url_filter(spark, list(expected))
    assert [row.decided_by for row in results] == list(expected.values())
    assert all(
        row.rule is None and (row.verdict == BLOCK) == bool(row.decided_by)
        for row in results
    )


def test_handles_duplicates_empty_inputs_and_position_limit(spark):
    pages_df = create_dataframe(
        spark, [(None, "http://example.net/")] * 2, "page_id long, url string"
    )
    assert [row.verdict for row in classify_urls(pages_df, globs=()).collect()] == [
        "allow"
    ] * 2
    assert run_url_filter(spark, []) == []
    with pytest.raises(ValueError, match="positions"):
        classify_urls(pages_df, globs=[GlobRule(BLOCK, "a" * MAX_POSITIONS)])
