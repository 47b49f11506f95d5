"""Price comparisons for the same product across stores and retailers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import BUNDLED_FEED, FEEDS, RESULTS_FEED
from aislemill.functions.barcodes import parse_gtin, gtin14, is_valid_gtin
from aislemill.functions.prices import is_valid_price
from aislemill.functions.times import offer_week_of
from aislemill.operators.evaluation import with_columns_evaluated_once
from aislemill.operators.groups import SkewAwareGroups
from aislemill.operators.ranks import (
    LOWER_MEDIAN,
    UPPER_MEDIAN,
    value_at_rank,
    rank_distinct_values,
)
from aislemill.operators.temporal import asof_join
from aislemill.sources.listings import read_all_listings, read_feed_listings

# Competitor prices older than this are considered stale and ignored.
MAX_COMPETITOR_PRICE_AGE = "14 days"


def store_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price spread across stores for each results-feed product and offer week."""
    prices = (
        read_feed_listings(spark, data_dir, RESULTS_FEED)
        .where(F.isnotnull("product_key") & is_valid_price(F.col("price")))
        .withColumns(
            {"product_id": F.col("product_key"), "offer_week": offer_week_of("run_at")}
        )
    )
    groups = SkewAwareGroups.measure(prices, ["product_id", "offer_week"])
    store_prices = (
        groups.gather(prices)
        .groupBy(*groups.keys, "store_id")
        .agg(F.min("price").alias("price"))
    )
    spreads = rank_distinct_values(
        store_prices, groups, "price", F.min("store_id").alias("store_id")
    ).agg(
        F.max("n").alias("stores"),
        F.min("price").alias("lowest"),
        (value_at_rank(LOWER_MEDIAN) / 2 + value_at_rank(UPPER_MEDIAN) / 2).alias(
            "median"
        ),
        F.max("price").alias("highest"),
        F.min_by("store_id", "price").alias("cheapest_store"),
    )
    return spreads.where("stores > 1")


def _read_prices_with_gtin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both feeds' listings with a valid price and barcode, adding the parsed barcode as ``gtin``."""
    priced_listings = read_all_listings(spark, data_dir).where(
        is_valid_price(F.col("price"))
    )
    return with_columns_evaluated_once(priced_listings, gtin=parse_gtin("code")).where(
        is_valid_gtin("gtin")
    )


def _measure_barcode_groups(
    spark: SparkSession, data_dir: str, *extra_keys: str
) -> SkewAwareGroups:
    derived_cols = {"gtin": parse_gtin("code"), "offer_week": offer_week_of("run_at")}
    barcoded_listings = read_all_listings(spark, data_dir).where("code != ''")
    return SkewAwareGroups.measure(
        barcoded_listings, ["gtin", *extra_keys], derived_cols
    )


def compare_by_barcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the retailers' median store prices per barcode and offer week, and report the cheaper."""
    prices = _read_prices_with_gtin(spark, data_dir).withColumn(
        "offer_week", offer_week_of("run_at")
    )
    groups = _measure_barcode_groups(spark, data_dir, "offer_week", "feed")
    grouped_by_store = groups.gather(prices).groupBy(*groups.keys, "store_id")
    medians = rank_distinct_values(
        grouped_by_store.agg(F.min("price").alias("price")), groups, "price"
    ).agg(value_at_rank(LOWER_MEDIAN).alias("price"), F.max("n").alias("stores"))
    pivot_cols = [
        F.expr(f"max({metric}) FILTER (WHERE feed = '{feed}') AS {feed}_{metric}")
        for metric in ("price", "stores")
        for feed in FEEDS
    ]
    cheaper_feed_sql = """CASE
        WHEN bundled_price < results_price THEN 'bundled'
        WHEN bundled_price > results_price THEN 'results'
        ELSE 'same' END"""
    return (
        medians.groupBy(gtin14("gtin").alias("gtin14"), "offer_week")
        .agg(*pivot_cols)
        .dropna(subset=["bundled_price", "results_price"])
        .withColumn("cheaper", F.expr(cheaper_feed_sql))
    )


def rival_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each bundled price to the competitor's latest price for the same barcode."""
    prices = _read_prices_with_gtin(spark, data_dir)
    groups = _measure_barcode_groups(spark, data_dir)
    bundled_prices = prices.where(F.col("feed") == BUNDLED_FEED.name).select(
        "record_id", "gtin", "run_at", "price"
    )
    competitor_prices = prices.where(F.col("feed") == RESULTS_FEED.name).groupBy(
        "gtin", "run_at"
    )
    competitor_prices = competitor_prices.agg(F.min("price").alias("price"))
    return asof_join(
        bundled_prices.distinct(),
        competitor_prices,
        groups,
        "run_at",
        MAX_COMPETITOR_PRICE_AGE,
    ).select(
        "record_id",
        gtin14("gtin").alias("gtin14"),
        "price",
        F.expr("event.run_at AS rival_at"),
        F.expr("event.price AS rival_price"),
    )
