"""Tests for URL filtering rules. All hosts are fictitious."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeline.llm.queries import URL_RULES
from gaugeline.llm.urls import (
    ALLOW,
    BLOCK,
    RuleTrie,
    UrlRule,
    filter_allowed_pages,
    classify_urls,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns

HOSTS = st.text("ab.", min_size=1, max_size=4)
PATHS = st.text("ab/", max_size=4)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.builds(UrlRule, st.sampled_from([ALLOW, BLOCK]), HOSTS, PATHS), min_size=1
    ),
    HOSTS,
    PATHS,
)
def test_trie_lookup_matches_linear_scan(rules, subdomain, path_suffix):
    trie = RuleTrie.of(rules)
    for host, path in (
        (subdomain, path_suffix),
        (subdomain + rules[0].host, rules[0].path + path_suffix),
    ):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        assert trie.longest_match(host, path) == max(
            matching_rules, key=lambda rule: rule.precedence, default=None
        )


def test_classifies_and_filters_edge_case_urls(spark):
    long_path = "/en/" + "x/" * 50_000
    cases = {
        "https://WWW.Example.COM/en/a?x=/y#z": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", BLOCK),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "x://É.net/fr/?u=http://a.com/": ("É.net", "/fr/", "net/fr/", BLOCK),
        "http://a.net/fr": ("a.net", "/fr", None, ALLOW),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, ALLOW),
        "http://example.com#/en/": ("example.com", "", None, ALLOW),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            BLOCK,
        ),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    rows = [*enumerate(cases), (None, ""), (None, "")]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )
    assert_rows_equal(
        classify_urls(pages_df, URL_RULES),
        [(page_id, *cases[url]) for page_id, url in rows],
    )
    allowlisted_rows = [
        (page_id, url, *["mine"] * len(CONFLICTING_COLUMNS))
        for page_id, url in rows
        if cases[url][2] and cases[url][3] == ALLOW
    ]
    assert_rows_equal(
        filter_allowed_pages(pages_df, URL_RULES, default=BLOCK), allowlisted_rows
    )


def test_block_rule_takes_precedence_on_tie():
    rules = [UrlRule(BLOCK, "a.org"), UrlRule(ALLOW, "a.org")]
    for ordered_rules in (rules, rules[::-1]):
        assert RuleTrie.of(ordered_rules).longest_match("a.org", "/") == rules[0]


def test_rejects_rules_exceeding_max_chars():
    with pytest.raises(ValueError, match="more than 20 characters"):
        RuleTrie.of(URL_RULES, max_chars=20)
