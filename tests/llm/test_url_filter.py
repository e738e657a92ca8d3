"""Tests for URL filtering with static and mined rules."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from queuecast.llm.queries import URL_RULES
from queuecast.llm.url_filter import (
    MiningSettings,
    filter_urls,
    mine_rules,
    create_rule_table,
    url_tokens,
)
from tests.llm.corpus import collect_sorted_rows, sort_rows, with_conflicting_columns

# Synthetic URLs.
LABELED_URLS = [
    *(
        (f"https://casino-{name}.example.net/play/{i}", "block")
        for i, name in enumerate("abcdefgh")
    ),
    *((f"https://news.example.net/story/{i}.html", "allow") for i in range(8)),
    *((f"https://news.example.net/ads/{i}", "block") for i in range(6)),
    *((f"https://shop.example.com/ads/{i}", "allow") for i in range(6)),
]


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string")
    )


def test_longest_matching_static_rule_takes_precedence(spark):
    cases = [
        (
            1,
            "https://A.Example.ORG/en/15?x=/es/#y",
            "a.example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        (2, "https://example.org/en/25", "example.org", "/en/25", "org/", "allow"),
        (2, "https://example.org/en/25", "example.org", "/en/25", "org/", "allow"),
        (3, "https://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        (4, "https://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        (
            5,
            "https://example.org?next=http://b.com/de/",
            "example.org",
            "",
            None,
            "allow",
        ),
        (6, "ftp://É.com/de/\nx", "É.com", "/de/\nx", "com/de/", "block"),
        (7, "http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        (8, "example.org/es/1", "", "", None, "allow"),
        (9, "", "", "", None, "allow"),
        (None, None, "", "", None, "allow"),
        (
            10,
            f"http://{'a.' * 20_000}com/fr/",
            f"{'a.' * 20_000}com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
    ]
    result_df = filter_urls(
        create_pages_df(spark, [case[:2] for case in cases]),
        create_rule_table(spark, URL_RULES),
    )
    assert [row[:5] for row in collect_sorted_rows(result_df)] == sort_rows(
        (case[0], *case[2:]) for case in cases
    )


def generate_labeled_urls(seed, n_urls):
    """Yield synthetic (url, verdict) pairs, blocking URLs that contain either spam word set, with 1% label noise."""
    rng = random.Random(seed)
    for i in range(n_urls):
        words = rng.sample(
            ["free", "casino", "cheap", "pills", "now", "hong-kong", "news"],
            rng.randint(1, 5),
        )
        is_spam = {"free", "casino"} <= {*words} or {"cheap", "pills", "now"} <= {
            *words
        }
        verdict = "block" if is_spam != (rng.random() < 0.01) else "allow"
        yield f"http://{rng.choice(['a.net', 'b.net', 'b.com'])}/{i}?{'+'.join(words)}", verdict


def collect_url_tokens(urls_df):
    return urls_df.select(url_tokens(F.col("url")), *urls_df.columns).collect()


def reference_rules(labels_df, min_confidence):
    support, rule_support = Counter(), Counter()
    for tokens, _, verdict in collect_url_tokens(labels_df.dropna().distinct()):
        for itemset in (
            c
            for n in range(len(tokens))
            for c in itertools.combinations(sorted(tokens), n + 1)
        ):
            support[itemset] += 1
            rule_support[itemset, verdict] += 1
    confidences = {
        key: n / support[key[0]]
        for key, n in rule_support.items()
        if n >= 5 and n / support[key[0]] >= min_confidence
    }
    return [
        (confidence, rule_support[tokens, verdict], verdict, list(tokens))
        for (tokens, verdict), confidence in confidences.items()
        if all(
            confidences.get((subset, verdict), 0) < confidence
            for subset in itertools.combinations(tokens, len(tokens) - 1)
        )
    ]


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [LABELED_URLS[0], (None, "block"), ("http://a/", None)]
    return spark.createDataFrame(
        [*LABELED_URLS, *generate_labeled_urls(1, 200), *edge_cases], ["url", "verdict"]
    )


def test_mined_rules_match_brute_force_reference(labels):
    mined_rules = [
        (rule.confidence, rule.n_urls, rule.verdict, sorted(tokens))
        for rule in mine_rules(labels, MiningSettings(min_confidence=0.6)).collect()
        for tokens in itertools.product(*rule.terms)
    ]
    assert sorted(mined_rules) == sorted(reference_rules(labels, 0.6))
    blocked_itemsets = [
        tokens for *_, verdict, tokens in mined_rules if verdict == "block"
    ]
    assert ["word=casino", "word=free"] in blocked_itemsets and [
        "word=cheap",
        "word=now",
        "word=pills",
    ] in blocked_itemsets


def test_indexed_rule_lookup_matches_linear_scan(spark, labels):
    urls = [
        "http://new.test/free-casino",
        "http://new.test/free",
        *(url for url, _ in generate_labeled_urls(2, 100)),
    ]
    pages_df = create_pages_df(spark, list(enumerate(urls)))
    rules = reference_rules(labels, 0.9)
    expected = [
        max(
            (rule for rule in rules if set(rule[3]) <= set(tokens)),
            default=(None, 0, "allow"),
        )[2::-2]
        for tokens, *_ in collect_url_tokens(pages_df.select("url"))
    ]
    result_df = filter_urls(
        pages_df,
        create_rule_table(spark, {}),
        labels,
        MiningSettings(min_confidence=0.9),
    )
    assert [(row[4], row[6]) for row in collect_sorted_rows(result_df)] == expected
    assert [verdict for verdict, _ in expected[:2]] == ["block", "allow"]


def test_unmatched_urls_fall_back_to_mined_rules_without_python_udfs(spark):
    long_path = "/".join(map("".join, itertools.product("abcdefgh", repeat=2)))
    long_urls = [
        (f"https://long.example.edu/{long_path}/{i}", "allow") for i in range(6)
    ]
    urls = [
        "http://my-casino.test/",
        "http://casino.example.org/",
        "http://b.example.net/ads/",
        "http://b.test/ads/",
    ]
    labels_df = spark.createDataFrame(LABELED_URLS + long_urls, ["url", "verdict"])
    result_df = filter_urls(
        create_pages_df(spark, list(enumerate(urls))),
        create_rule_table(spark, URL_RULES),
        labels_df,
    )
    assert [row[4:6] for row in collect_sorted_rows(result_df)] == [
        ("block", "word=casino"),
        ("allow", None),
        ("block", "word=ads & word=net"),
        ("allow", None),
    ]
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(create_pages_df(spark, []), create_rule_table(spark, {})).count()
        == 0
    )
