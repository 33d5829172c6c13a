"""Tests for URL filtering on synthetic URLs: explicit rules against known results, mined rules against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import partial
from itertools import combinations
from urllib.parse import urlsplit

import pytest

from tests.compare import assert_rows
from wardbook.llm import queries
from wardbook.llm.url_filter import MinedRule, filter_urls, mine_rules

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs labelled as blocked if they contain `casino`, or both `free` and `bets`."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(["news", "news", "news", "casino", "free", "shop"])
        page = rng.choice(["bets", "home", "about"])
        url = f"https://{host}.example.{rng.choice(['org', 'test'])}/{page}/{rng.randrange(99)}"
        rows.append((url, host == "casino" or (host, page) == ("free", "bets")))
    return rows


def tokenize_url(url: str) -> list[str]:
    components = zip(("host", "path", "query"), urlsplit(url)[1:4])
    return sorted(
        {
            f"{component}:{word}"
            for component, text in components
            for word in re.findall("[a-z]+", text)
        }
    )


def test_explicit_rules_match_subdomains_and_prefer_longest_match(frame):
    expected = [
        (
            "http://A.Example.COM/en/x?q=/y",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        ("http://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
        (
            "://m.www.example.com/en/#",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://net/fr/1", "net", "/fr/1", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("x\n?://a.net/es/\nhttp://b/", "a.net", "/es/\nhttp://b/", "net/es/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts_df = filter_urls(
        frame("url string", [row[:1] for row in expected]), queries.URL_RULES
    )
    assert_rows(verdicts_df.select("url", "host", "path", "rule", "verdict"), expected)


def brute_force_rules(rows: list[tuple[str, bool]]) -> set[MinedRule]:
    baskets = [(tokenize_url(url), label) for url, label in rows]
    itemsets = [
        (s, label)
        for b, label in baskets
        for n in (1, 2, 3)
        for s in combinations(b, n)
    ]
    total_counts = Counter(s for s, _ in itemsets)
    blocked_counts = Counter(s for s, label in itemsets if label)
    candidates = {
        s: n / total_counts[s]
        for s, n in blocked_counts.items()
        if n >= 10 and n / total_counts[s] >= 0.8
    }
    return {
        MinedRule(s, blocked_counts[s], confidence)
        for s, confidence in candidates.items()
        if not any(
            set(other) < set(s) and candidates[other] >= confidence
            for other in candidates
        )
    }


def test_mined_rules_match_brute_force(frame):
    rng = random.Random(0)
    rows = [
        (url, is_blocked != (rng.random() < 0.05))
        for url, is_blocked in generate_labelled_urls(1, 900)
    ]
    expected = brute_force_rules(rows)
    actual = mine_rules(
        frame(LABELLED_SCHEMA, [*rows, (None, True), ("https://casino.test/", None)])
    )
    assert set(actual) == expected and len(expected) > 2


def check_long_urls(frame, basket_tokens) -> None:
    """Check that `x`, `y` and `z` form a rule: each is least predictive alone, but together they are always blocked."""
    rng, rows = random.Random(3), []
    for _ in range(400):
        weak_tokens = rng.sample("xyz", rng.choice([0, 0, 1, 2, 2, 2, 2, 2, 3]))
        is_blocked = len(weak_tokens) == 3 or (not weak_tokens and rng.random() < 0.8)
        num_extra_tokens = (
            12 if len(weak_tokens) == 3 else rng.randint(0, 12 if is_blocked else 4)
        )
        path = "/".join([*weak_tokens, *rng.sample("abcdefghijklmn", num_extra_tokens)])
        rows.append((f"http://site.test/{path}", is_blocked))
    actual = mine_rules(frame(LABELLED_SCHEMA, rows), basket_tokens=basket_tokens)
    assert ("path:x", "path:y", "path:z") in {rule.tokens for rule in actual}
    assert set(actual) == brute_force_rules(rows)


@pytest.mark.parametrize("basket_tokens", [0, 10, 17])
def test_mining_finds_all_rules_in_long_urls(frame, basket_tokens, side_by_side):
    side_by_side(partial(check_long_urls, frame))


def test_held_out_urls_are_classified_by_token_combinations(frame):
    rules = mine_rules(frame(LABELLED_SCHEMA, generate_labelled_urls(1, 600)))
    assert {rule.tokens for rule in rules} == {
        ("host:casino",),
        ("host:free", "path:bets"),
    }
    predictions = filter_urls(
        frame(LABELLED_SCHEMA, generate_labelled_urls(2, 200)), mined=rules
    ).collect()
    assert all((row.verdict == "block") == row.blocked for row in predictions)


def test_explicit_rule_overrides_mined_rule(frame):
    urls_df = frame("url string", [("http://casino.com/",), ("http://casino.org/",)])
    verdicts_df = filter_urls(
        urls_df, queries.URL_RULES, [MinedRule(("host:casino",), 10, 1.0)]
    )
    expected = [("casino.com", "allow"), ("casino.org", "block")]
    assert_rows(verdicts_df.select("host", "verdict"), expected)


def test_frequent_url_with_many_tokens_is_mined_in_bounded_time(frame):
    long_url = "http://spam.test/" + "/".join(f"w{i}" for i in range(500))
    rules = mine_rules(
        frame(
            LABELLED_SCHEMA,
            [(long_url, True)] * 20 + [("http://ham.test/", False)] * 20,
        )
    )
    assert (
        filter_urls(frame("url string", [(long_url,)]), mined=rules).first().verdict
        == "block"
    )


def test_tokens_that_always_cooccur_are_not_combined(frame):
    path = "/".join(f"w{i}" for i in range(500))
    rows = [
        (f"http://spam/{path}", True),
        (f"http://ham/{path}", False),
        ("http://spam/", False),
    ]
    actual = {rule.tokens for rule in mine_rules(frame(LABELLED_SCHEMA, rows * 20))}
    assert actual == {("host:spam", f"path:w{i}") for i in range(500)}


def test_blocked_urls_without_shared_tokens_yield_no_rules(frame):
    assert (
        mine_rules(frame(LABELLED_SCHEMA, [(f"http://h{i}/", True) for i in range(20)]))
        == []
    )


def test_mined_rule_can_match_ip_address(frame):
    rows = [("http://10.0.0.1:80/1", True), ("http://10.0.0.2/1", False)] * 10
    assert [rule.tokens for rule in mine_rules(frame(LABELLED_SCHEMA, rows))] == [
        ("host:10.0.0.1",)
    ]


def test_url_verdicts_query_matches_brute_force_and_applies_mined_rules(spark, large):
    def match_explicit_rule(url: str) -> tuple:
        _, host, path, *_ = urlsplit(url)
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return (
            host,
            path,
            *max(matches, key=lambda pair: len(pair[0]), default=(None, None)),
        )

    urls = dict(
        spark.read.parquet(f"{large}/pages.parquet").select("page_id", "url").collect()
    )
    labelled_urls = [
        (url, match_explicit_rule(url)[3] == "block")
        for url in urls.values()
        if match_explicit_rule(url)[3]
    ]
    rules = brute_force_rules(labelled_urls)
    expected = []
    for page_id, url in urls.items():
        *fields, verdict = match_explicit_rule(url)
        matches_mined_rule = any(
            set(rule.tokens) <= set(tokenize_url(url)) for rule in rules
        )
        expected.append(
            (page_id, *fields, verdict or ("block" if matches_mined_rule else "allow"))
        )
    assert {row[4] for row in expected if row[3] is None} == {"allow", "block"}
    assert_rows(queries.url_verdicts(spark, large).drop("mined_rule"), expected)
