"""Clustering of stores into price zones: groups with similar price levels for the same products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.operators.groups import SkewAwareGroups, join_adaptively
from aislemill.operators.ranks import UPPER_MEDIAN, value_at_rank, rank_distinct_values
from aislemill.sources.listings import STORE_PRODUCT_KEY, read_shelf_prices
from aislemill.storage import materialize

MAX_ZONES = 4
HISTOGRAM_BINS = 4096


def compute_store_price_levels(prices: DataFrame) -> DataFrame:
    """Compute each store's ``price_level``: the geometric mean of its relative median prices.

    Each median is relative to the product's geometric mean across stores. Only ``products`` priced
    in at least two stores count. Logarithms are summed as decimals, so stores with the same prices
    get exactly the same level regardless of row order.
    """
    groups = SkewAwareGroups.measure(prices, STORE_PRODUCT_KEY)
    deduped_prices = groups.gather(
        prices.select(*STORE_PRODUCT_KEY, "record_id", "price")
    ).distinct()
    log_price = (
        F.ln(value_at_rank(UPPER_MEDIAN)).cast("decimal(18,14)").alias("log_price")
    )
    store_medians = materialize(
        rank_distinct_values(deduped_prices, groups, "price").agg(log_price)
    )
    product_means = store_medians.groupBy("stockcode").agg(
        F.avg("log_price").alias("mean"), F.count("*").alias("n")
    )
    return (
        join_adaptively(store_medians, product_means.where("n > 1"), ["stockcode"])
        .groupBy("store_id")
        .agg(
            F.count("*").alias("products"),
            F.expr("exp(avg(log_price - mean)) AS price_level"),
        )
    )


def cluster_1d(
    df: DataFrame, value_col: str, num_clusters: int, output_col: str
) -> DataFrame:
    """Cluster rows by ``value_col`` with 1-D k-means, numbering clusters from 1 in ascending order.

    Spark aggregates the rows into a fixed-size histogram, on which the optimal splits are computed
    exactly. ``df`` is scanned more than once.
    """
    min_value, max_value = df.agg(F.min(value_col), F.max(value_col)).first()
    if min_value == max_value:
        return df.withColumn(output_col, F.lit(1))
    bin_index = F.width_bucket(
        value_col, F.lit(min_value), F.lit(max_value), HISTOGRAM_BINS
    )
    histogram = df.groupBy(bin_index).agg(
        F.count("*"), F.sum(F.col(value_col) - min_value)
    )
    bins, counts, sums = np.array(sorted(histogram.collect())).T
    split_indicators = [
        (bin_index >= bins[start]).cast("int")
        for start in _find_optimal_splits(counts, sums, num_clusters)
    ]
    return df.withColumn(output_col, sum(split_indicators, F.lit(1)))


def _find_optimal_splits(
    counts: np.ndarray, sums: np.ndarray, num_clusters: int
) -> list[int]:
    """Find the starting bin index of each cluster after the first, using dynamic programming.

    Minimising the within-cluster sum of squares is equivalent to maximising the total of
    ``sum ** 2 / count`` over all clusters.
    """
    prefix_counts, prefix_sums = (
        np.concatenate([[0], np.cumsum(values)]) for values in (counts, sums)
    )
    best_scores = np.concatenate([[-np.inf], prefix_sums[1:] ** 2 / prefix_counts[1:]])
    splits: list[list[int]] = [[] for _ in best_scores]
    for _ in range(min(num_clusters, len(counts)) - 1):
        for end in range(len(counts), 0, -1):
            last_cluster_scores = (prefix_sums[end] - prefix_sums[:end]) ** 2 / (
                prefix_counts[end] - prefix_counts[:end]
            )
            start = int(np.argmax(best_scores[:end] + last_cluster_scores))
            best_scores[end], splits[end] = best_scores[start] + last_cluster_scores[
                start
            ], [*splits[start], start]
    return splits[-1]


def cluster_price_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the bundled retailer's stores into at most four zones, numbered from the cheapest."""
    price_levels = materialize(
        compute_store_price_levels(read_shelf_prices(spark, data_dir))
    )
    return cluster_1d(price_levels, "price_level", MAX_ZONES, "zone")
