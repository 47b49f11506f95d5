"""Test listed URL rules against equivalent SQL, and mined association rules against a brute-force search."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pytest

from aislemill.llm import jobs
from aislemill.llm.equivalent_sql import LISTED_URL_RULES_SQL
from aislemill.llm.url_filters import filter_urls, mine_url_rules, url_tokens
from aislemill.storage import stage
from tests.llm.corpus import assert_matches_sql, frame, generate_text, write_corpus
from tests.support.compare import collect_sorted_rows

EXPECTED_VERDICTS = {
    None: (None, "allow"),
    "example.net/x": (None, "allow"),
    "http://net/": ("net/", "block"),
    "http://a.NET": (None, "allow"),
    "http://a.net?x=/": (None, "allow"),
    "http://a.net:80/": (None, "allow"),
    "http://internet/": (None, "allow"),
    "HTTP://É.Example.NET/en/a#b": ("example.net/en/", "allow"),
    "http://example.net/EN/": ("net/", "block"),
    "http://badexample.net/en/": ("net/", "block"),
    "://a.b.example.com/de/\n?u=http://x.org/fr/": ("example.com/de/", "block"),
    "a?b://x.org/fr/": ("org/fr/", "allow"),
}


def generate_labelled_urls(seed, count):
    """Yield (url, verdict) pairs, blocking exactly the URLs with host token "win" and path token "cash"."""
    rng = Random(seed)
    for i in range(count):
        host = rng.choice(["win", "news", "shop"])
        path = rng.choice(["cash", "cup", "tea"])
        url = f"https://{host}-{rng.choice('abc')}.example/{path}/{i}"
        yield url, "block" if (host, path) == ("win", "cash") else "allow"


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(
        list(generate_labelled_urls(0, 600)), "url string, verdict string"
    )


@pytest.fixture(scope="module")
def mined(labelled):
    return stage(mine_url_rules(labelled))


def test_listed_rules_match_sql(spark, sample_tables, tmp_path):
    synthetic_dir = write_corpus(
        tmp_path,
        pages=[(page_id, url, "") for page_id, url in enumerate(EXPECTED_VERDICTS)],
    )
    for data_dir in (sample_tables, synthetic_dir):
        verdicts_df = jobs.url_verdicts(spark, data_dir)
        assert_matches_sql(verdicts_df, data_dir, LISTED_URL_RULES_SQL)
    assert [
        row[1:]
        for row in collect_sorted_rows(verdicts_df, "page_id", "rule", "verdict")
    ] == list(EXPECTED_VERDICTS.values())


def assert_rule_metrics(labelled, rules):
    baskets = labelled.select(url_tokens("url"), "verdict").collect()
    for rule in rules:
        verdicts = [
            verdict for tokens, verdict in baskets if set(rule.tokens) <= set(tokens)
        ]
        support_count = verdicts.count(rule.verdict)
        assert (rule.support, rule.confidence) == pytest.approx(
            (support_count / len(baskets), support_count / len(verdicts))
        )
        assert (
            support_count >= 10
            and rule.confidence >= 0.8
            and rule.anchor in rule.tokens
        )


def test_mined_rules_have_exact_support_and_confidence(labelled, mined):
    rules = mined.collect()
    assert_rule_metrics(labelled, rules)
    assert [rule.tokens for rule in rules if rule.verdict == "block"] == [
        ["host:win", "path:cash"]
    ]


def test_mines_rule_from_distant_tokens_in_long_urls(spark):
    def pad_url(url, seed):
        return url.replace(
            ".example/", f".example/{generate_text(seed, 30).replace(' ', 'x-')}x/"
        )

    urls = [
        (pad_url(url, seed), verdict)
        for seed, (url, verdict) in enumerate(generate_labelled_urls(0, 150))
    ]
    urls += [(pad_url("https://copied.example/", -1000), "allow")] * 12
    labelled_df = spark.createDataFrame(urls, "url string, verdict string")
    rules = mine_url_rules(labelled_df).collect()
    assert_rule_metrics(labelled_df, rules)
    assert [rule.tokens for rule in rules if rule.verdict == "block"] == [
        ["host:win", "path:cash"]
    ]


def brute_force_rules(baskets, max_rule_tokens):
    """Yield each rule that meets minimum support and confidence and is more confident than its immediate sub-rules."""
    sizes = range(1, max_rule_tokens + 1)
    support_counts = Counter(
        (itemset, verdict)
        for tokens, verdict in baskets
        for size in sizes
        for itemset in combinations(sorted(tokens), size)
    )
    confidences = {
        (itemset, verdict): count
        / (support_counts[itemset, "allow"] + support_counts[itemset, "block"])
        for (itemset, verdict), count in support_counts.items()
        if count >= 10
    }
    for (itemset, verdict), confidence in confidences.items():
        if confidence >= 0.8 and all(
            confidences.get((subset, verdict), 0) < confidence
            for subset in combinations(itemset, len(itemset) - 1)
        ):
            yield list(itemset), verdict


@pytest.mark.parametrize("rule_tokens", [2, 3])
def test_mines_all_rules_with_many_frequent_tokens(spark, rule_tokens):
    # No single letter in these synthetic URLs forms a rule, and the predictive letters fall in different slices.
    rng = Random(2)
    paths = [rng.sample(ascii_lowercase, rng.choice([3, 12, 16])) for _ in range(120)]
    predictive_letters = set("azm"[:rule_tokens])
    urls = [
        (
            f"http://x/{'/'.join(path)}",
            "block" if predictive_letters <= set(path) else "allow",
        )
        for path in paths
    ]
    labelled_df = spark.createDataFrame(urls, "url string, verdict string")
    actual = sorted(
        (rule.tokens, rule.verdict)
        for rule in mine_url_rules(labelled_df, rule_tokens=rule_tokens).collect()
    )
    assert actual == sorted(
        brute_force_rules(
            labelled_df.select(url_tokens("url"), "verdict").collect(), rule_tokens
        )
    )
    assert (
        sorted(f"path:{letter}" for letter in predictive_letters),
        "block",
    ) in actual


def test_mines_rules_of_any_length(spark):
    paths = [path for size in range(8) for path in combinations("abcdefg", size)] * 3
    urls = [
        (
            f"http://x/{'/'.join(path)}",
            "block" if set("abcde") <= set(path) else "allow",
        )
        for path in paths
    ]
    labelled_df = spark.createDataFrame(urls, "url string, verdict string")
    actual = sorted(
        (rule.tokens, rule.verdict) for rule in mine_url_rules(labelled_df).collect()
    )
    assert actual == sorted(
        brute_force_rules(labelled_df.select(url_tokens("url"), "verdict").collect(), 8)
    )
    assert ([f"path:{letter}" for letter in "abcde"], "block") in actual


def test_mines_long_rule_not_contained_in_any_single_basket(spark):
    paths = {ascii_lowercase: "block"} | {
        ascii_lowercase.replace(letter, ""): "allow" for letter in "ahpz"
    }
    urls = [
        (f"http://x/{'/'.join(path)}", verdict) for path, verdict in paths.items()
    ] * 10
    rules = mine_url_rules(
        spark.createDataFrame(urls, "url string, verdict string")
    ).collect()
    common_tokens = [
        "host:x",
        *(f"path:{letter}" for letter in ascii_lowercase if letter not in "ahpz"),
    ]
    expected = [([token], "allow", 0.8, 0.8) for token in common_tokens]
    expected.append(([f"path:{letter}" for letter in "ahpz"], "block", 1.0, 0.2))
    assert sorted(rule[:4] for rule in rules) == sorted(expected)


def test_falls_back_to_mined_rules_when_no_listed_rule_matches(
    spark, mined, any_groups, capsys
):
    urls = [*generate_labelled_urls(1, 200)] + [
        ("https://win-b.example/cash/1", "block")
    ] * 5
    listed_rules_df = spark.sql(
        "SELECT 'win-a.example' AS host, '/' AS path, 'allow' AS verdict"
    )
    verdicts_df = filter_urls(
        frame(spark, "pages", [(n, url, None) for n, (url, _) in enumerate(urls)]),
        listed_rules_df,
        mined,
    )
    expected = [
        (page_id, "allow" if "win-a" in url else verdict)
        for page_id, (url, verdict) in enumerate(urls)
    ]
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict") == expected
    verdicts_df.explain()
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
