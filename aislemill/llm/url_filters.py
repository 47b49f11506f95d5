"""URL filtering with explicit allow/block lists and association rules, using only DataFrame operations.

FP-growth mines short itemsets of URL tokens associated with a verdict in labelled URLs. These are
extended one token at a time for as long as that can still produce a better rule. Rules that meet
the support and confidence thresholds are indexed by their rarest token, so each URL is only checked
against rules that could match it (after Liu, Hsu and Ma, KDD 1998).
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislemill.llm.urls import url_host, url_path, url_query
from aislemill.operators.evaluation import with_columns_evaluated_once
from aislemill.operators.groups import SkewAwareGroups, join_per_group
from aislemill.session import parallelism
from aislemill.storage import stage

ALLOW, BLOCK = "allow", "block"

# FP-growth enumerates every subset of a frequent basket, so URLs with more frequent tokens than
# this are split across several baskets.
BASKET_TOKENS = 12

# The baskets cover all itemsets of up to this many tokens. Longer itemsets are generated from these.
SEED_TOKENS = 3

_LEAVE_ONE_OUT_SQL = (
    "explode(transform(tokens, token -> array_remove(tokens, token))) AS fewer"
)
_MATCHES_RULE_SQL = "forall(rule.tokens, token -> array_contains(tokens, token))"


def url_tokens(url: Column | str) -> Column:
    """Return a URL's distinct tokens, prefixed by URL part, e.g. ``host:casino``. Numbers become ``0``."""

    def tokenize_part(prefix: str, part: Column) -> Column:
        words = F.regexp_extract_all(
            F.regexp_replace(F.lower(part), r"\d+", "0"), F.lit(r"\p{L}+|0"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    parts = (
        tokenize_part("host", url_host(url)),
        tokenize_part("path", url_path(url)),
        tokenize_part("query", url_query(url)),
    )
    return F.array_distinct(F.concat(*parts))


def mine_url_rules(
    labelled_df: DataFrame,
    min_support: float = 0.002,
    min_urls: int = 10,
    min_confidence: float = 0.8,
    rule_tokens: int | None = None,
) -> DataFrame:
    """Mine association rules that predict a verdict from URL tokens.

    A rule must hold for at least ``min_urls`` URLs and a ``min_support`` fraction of all URLs, and
    have higher confidence than the same rule with one token removed. Every such rule is found,
    regardless of rule or URL length. The result is empty if there are no labels.

    Args:
        labelled_df: Columns ``url`` and ``verdict``. Every ``allow`` or ``block`` row is counted.
        rule_tokens: Optional maximum number of tokens per rule.

    Returns:
        Each rule's ``tokens``, ``verdict``, ``confidence``, ``support`` and ``anchor`` (its rarest token).
    """
    if rule_tokens is not None and rule_tokens < 1:
        raise ValueError("a rule has at least 1 token")
    valid_df = labelled_df.where(F.col("verdict").isin(ALLOW, BLOCK)).select(
        url_tokens("url").alias("tokens"), "verdict"
    )
    examples = stage(valid_df.withColumn("example", F.monotonically_increasing_id()))
    total = examples.count()
    min_count = max(min_urls, math.ceil(min_support * total), 1)

    occurrences = examples.select(
        "example", "verdict", F.explode("tokens").alias("token")
    )
    token_counts = stage(
        occurrences.groupBy("token")
        .agg(F.count("*").alias("urls"))
        .where(F.col("urls") >= min_count)
    )
    # Infrequent tokens cannot appear in any rule, and dropping them makes many token sets identical.
    frequent_tokens = join_per_group(occurrences, token_counts, ["token"]).groupBy(
        "example", "verdict"
    )
    pruned_examples = stage(
        frequent_tokens.agg(F.sort_array(F.collect_list("token")).alias("tokens")).drop(
            "example"
        )
    )

    def count_support(itemsets: DataFrame) -> DataFrame:
        postings = join_per_group(
            itemsets.withColumn("token", F.explode("tokens")), token_counts, ["token"]
        )
        anchored = postings.groupBy("tokens").agg(
            F.expr("min(struct(urls, token)).token AS anchor")
        )
        return stage(
            _count_matches(anchored, pruned_examples).where(
                F.col("agreeing") >= min_count
            )
        )

    size = min(rule_tokens or SEED_TOKENS, SEED_TOKENS)
    itemset_counts = count_support(
        _mine_frequent_itemsets(_build_baskets(pruned_examples, size), min_count, size)
    )
    while (
        size != rule_tokens
        and not (
            candidates := _generate_candidate_itemsets(itemset_counts, size)
        ).isEmpty()
    ):
        itemset_counts = itemset_counts.unionByName(count_support(candidates))
        size = size + 1

    confidence = F.col("agreeing") / F.col("matching")
    support = F.col("agreeing") / max(total, 1)
    rules = itemset_counts.where(confidence >= min_confidence)
    rules = rules.select(
        "tokens",
        "verdict",
        confidence.alias("confidence"),
        support.alias("support"),
        "anchor",
    )
    return _drop_redundant_rules(rules)


def filter_urls(
    pages: DataFrame,
    listed_rules: DataFrame,
    mined_rules: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Classify each row's ``url`` by a listed rule, falling back to a mined rule and then ``default``.

    The output columns are ``page_id``, ``host``, ``path``, ``rule`` (the listed rule, or null),
    ``verdict``, and the best matching ``mined_rule`` with its ``confidence``. A URL that is null
    or has no ``://`` gets an empty host and path, and matches no rule. Duplicate rows and null
    ids are preserved, and other input columns are ignored.

    Args:
        listed_rules: Columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
            subdomains if its path is a prefix of the URL's path. The longest rule takes precedence,
            then the longer host, then ``block``.
        mined_rules: Output of :func:`mine_url_rules`. The highest confidence takes precedence, then
            the highest support, then ``block``.
    """
    page_urls = pages.select(
        "page_id", F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url")
    )
    urls = page_urls.select("url").distinct()
    urls = with_columns_evaluated_once(
        urls, host=url_host("url"), path=url_path("url"), tokens=url_tokens("url")
    )
    classified_urls = _with_mined_rule(
        _with_listed_rule(urls, listed_rules), mined_rules
    ).select(
        "url",
        "host",
        "path",
        F.concat("listed.host", "listed.path").alias("rule"),
        F.coalesce("listed.verdict", "mined.verdict", F.lit(default)).alias("verdict"),
        F.array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )
    return (
        SkewAwareGroups.measure(page_urls, ["url"])
        .join(page_urls, classified_urls)
        .drop("url")
    )


def _build_baskets(examples: DataFrame, seed_tokens: int) -> DataFrame:
    """Build baskets of ``items`` so that any ``seed_tokens`` tokens of an example share one with its verdict.

    The tokens are split into slices, and each combination of ``seed_tokens`` slices forms a basket.
    """
    slice_size = BASKET_TOKENS // seed_tokens
    num_slices = f"greatest(int(ceil(size(tokens) / {slice_size})), {seed_tokens})"
    baskets = examples.selectExpr("tokens", "array(verdict) AS items", "0 AS chosen")
    for remaining in reversed(range(seed_tokens)):
        baskets = baskets.withColumn(
            "chosen",
            F.expr(f"explode(sequence(chosen + 1, {num_slices} - {remaining}))"),
        )
        baskets = baskets.withColumn(
            "items",
            F.expr(
                f"items || slice(tokens, (chosen - 1) * {slice_size} + 1, {slice_size})"
            ),
        )
    return stage(baskets.select("items"))


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, seed_tokens: int
) -> DataFrame:
    """Return the ``tokens`` itemsets that co-occur with a verdict in at least ``min_count`` baskets.

    A long URL can contribute several baskets, so basket counts may overestimate URL counts.
    """
    support = min((min_count - 0.5) / max(baskets.count(), 1), 1)
    model = FPGrowth(
        minSupport=support, numPartitions=parallelism(baskets.sparkSession)
    ).fit(baskets)
    tokens = F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK])))
    itemsets = model.freqItemsets.where(
        F.size("items").between(2, seed_tokens + 1)
    ).withColumn("tokens", tokens)
    return stage(
        itemsets.where("size(tokens) < size(items)").select("tokens").distinct()
    )


def _generate_candidate_itemsets(itemset_counts: DataFrame, size: int) -> DataFrame:
    """Generate itemsets of ``size + 1`` ``tokens`` whose subsets of ``size`` tokens are all extendable.

    A frequent subset is pruned if it has no counterexamples, or if one of its tokens excludes no
    counterexample: any longer rule would then be at least as confident with one token removed.
    """
    error_counts = itemset_counts.selectExpr(
        "tokens", "verdict", "matching - agreeing AS against"
    )
    imperfect = error_counts.where(f"size(tokens) = {size} AND against > 0")
    general = error_counts.where(f"size(tokens) = {size - 1}").withColumnRenamed(
        "tokens", "fewer"
    )
    redundant = imperfect.selectExpr("*", _LEAVE_ONE_OUT_SQL).join(
        general, ["fewer", "verdict", "against"]
    )
    extendable = stage(
        imperfect.join(redundant, ["tokens", "verdict"], "left_anti").selectExpr(
            "tokens AS fewer", "verdict"
        )
    )

    prefixes = extendable.selectExpr(
        "verdict",
        f"slice(fewer, 1, {size - 1}) AS stem",
        "element_at(fewer, -1) AS one",
    )
    pairs = prefixes.join(
        prefixes.withColumnRenamed("one", "other"), ["verdict", "stem"]
    ).where("one < other")
    candidates = pairs.selectExpr(
        "verdict", "stem || array(one, other) AS tokens"
    ).selectExpr("*", _LEAVE_ONE_OUT_SQL)
    subset_counts = (
        candidates.join(extendable, ["fewer", "verdict"])
        .groupBy("tokens", "verdict")
        .count()
    )
    return stage(subset_counts.where(f"count = {size + 1}").select("tokens").distinct())


def _count_matches(itemsets: DataFrame, examples: DataFrame) -> DataFrame:
    """For each itemset and ``verdict``, count the ``matching`` examples and those ``agreeing`` with the verdict."""
    index = itemsets.groupBy("anchor").agg(F.collect_list(F.struct("*")).alias("rules"))
    verdict_counts = (
        examples.groupBy("tokens").pivot("verdict", [ALLOW, BLOCK]).count().fillna(0)
    )
    candidates = join_per_group(
        verdict_counts.withColumn("anchor", F.explode("tokens")), index, ["anchor"]
    )
    matches = candidates.selectExpr(
        ALLOW, BLOCK, f"explode(filter(rules, rule -> {_MATCHES_RULE_SQL})) AS rule"
    )
    totals = matches.groupBy("rule").agg(
        F.sum(ALLOW).alias("allowed"), F.sum(BLOCK).alias("blocked")
    )
    unpivot_sql = (
        f"stack(2, '{ALLOW}', allowed, '{BLOCK}', blocked) AS (verdict, agreeing)"
    )
    return totals.selectExpr("rule.*", "allowed + blocked AS matching", unpivot_sql)


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    subsets = rules.selectExpr("*", _LEAVE_ONE_OUT_SQL)
    general = rules.selectExpr(
        "tokens AS fewer", "verdict", "confidence AS general_confidence"
    )
    redundant = subsets.join(general, ["fewer", "verdict"]).where(
        "general_confidence >= confidence"
    )
    return rules.join(redundant, ["tokens", "verdict"], "left_anti")


def _with_listed_rule(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    listed_rules = listed_rules.where(
        "host != '' AND path IS NOT NULL AND verdict IS NOT NULL"
    )
    (max_depth,) = listed_rules.selectExpr(
        r"coalesce(max(size(split(host, '\\.'))), 1)"
    ).first()
    domains = F.expr(
        f"array_distinct(transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n)))"
    )
    rule_sql = "struct(length(host || path) AS length, length(host) AS host_length, verdict, host, path) AS rule"
    index = listed_rules.selectExpr("host AS key", rule_sql)
    return _with_best_rule(
        urls, domains, index, "startswith(path, rule.path)", "listed"
    )


def _with_mined_rule(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    index = mined_rules.selectExpr(
        "anchor AS key", "struct(confidence, support, verdict, tokens) AS rule"
    )
    return _with_best_rule(urls, F.col("tokens"), index, _MATCHES_RULE_SQL, "mined")


def _with_best_rule(
    urls: DataFrame, keys: Column, index: DataFrame, match_sql: str, output_col: str
) -> DataFrame:
    """Look up each URL's ``keys`` in an inverted index and add the top-ranked ``rule`` satisfying ``match_sql``."""
    postings = index.groupBy("key").agg(F.collect_list("rule").alias("rules"))
    candidates = join_per_group(
        urls.withColumn("key", F.explode_outer(keys)), postings, ["key"], "left"
    )
    return candidates.groupBy(*urls.columns).agg(
        F.expr(f"max(array_max(filter(rules, rule -> {match_sql}))) AS {output_col}")
    )
