"""Offer analysis: frequency, discount depth, duration and was-price validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.functions.prices import is_discounted, is_valid_price
from aislemill.functions.times import week_of
from aislemill.operators.groups import SkewAwareGroups
from aislemill.operators.ordered import OrderedGroups, adjacent_value, highest, total
from aislemill.operators.temporal import add_trailing_count_and_max
from aislemill.sources.listings import (
    STORE_PRODUCT_KEY,
    read_all_listings,
    read_shelf_prices,
)

# Lookback window in which a store must have charged an advertised was-price.
CLAIM_PERIOD = "28 days"


def discount_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up offer share and mean discount depth by retailer, category and week, with subtotals."""
    price = F.col("price")
    was_price = F.col("was_price")
    discount_depth = F.when(
        is_discounted(price, was_price), (was_price - price) / was_price
    )
    dimensions = ["feed", "slug", "week"]
    # Pre-aggregate at the finest grain so the rollup doesn't expand every input record.
    return (
        read_all_listings(spark, data_dir)
        .where(is_valid_price(price))
        .select(
            "record_id",
            "feed",
            "slug",
            week_of("run_at").alias("week"),
            discount_depth.alias("depth"),
        )
        .distinct()
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("n"),
            F.count("depth").alias("reduced"),
            F.sum("depth").alias("depths"),
        )
        .rollup(*dimensions)
        .agg(
            F.expr("sum(n) AS records"),
            F.expr("sum(reduced) AS offers"),
            F.expr("sum(reduced) / sum(n) AS offer_share"),
            F.expr("try_divide(sum(depths), sum(reduced)) AS mean_depth"),
        )
    )


def _get_price_observations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, SkewAwareGroups]:
    """Return the latest price, was_price and ``on_offer`` per store, product and run, plus the groups."""
    prices = read_shelf_prices(spark, data_dir)
    groups = SkewAwareGroups.measure(prices, STORE_PRODUCT_KEY)
    latest_price_cols = [
        F.max_by(name, "record_id").alias(name) for name in ("price", "was_price")
    ]
    observations = (
        groups.gather(prices)
        .groupBy(*STORE_PRODUCT_KEY, "run_at")
        .agg(*latest_price_cols)
    )
    return (
        observations.withColumn(
            "on_offer", is_discounted(F.col("price"), F.col("was_price"))
        ),
        groups,
    )


def promotion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous offer period per store and product, with the days since the previous one."""
    observations, groups = _get_price_observations(spark, data_dir)
    on_offer = F.col("on_offer")
    # Gaps and islands: all rows in one offer period have the same count of preceding regular prices.
    ordered_groups = OrderedGroups.of(observations, groups, ["run_at"]).fold(
        before={
            "regular_prices": total(F.when(~on_offer, 1)),
            "offered_at": highest(F.when(on_offer, F.col("run_at"))),
        },
        after={"next_at": adjacent_value("run_at")},
    )
    gap_days_sql = "datediff(date(min(run_at)), date(min_by(offered_at, run_at)))"
    return (
        ordered_groups.rows.where(on_offer)
        .groupBy(*STORE_PRODUCT_KEY, "regular_prices")
        .agg(
            F.min("run_at").alias("started_at"),
            F.max("run_at").alias("last_seen"),
            F.count("*").alias("observations"),
            F.min("price").alias("lowest_price"),
            F.expr("count(next_at) < count(*) AS ongoing"),
            F.expr(f"{gap_days_sql} AS days_since_previous"),
        )
        .drop("regular_prices")
    )


def was_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the store charged at least each advertised was-price in the preceding four weeks."""
    observations, groups = _get_price_observations(spark, data_dir)
    verdict_sql = """CASE
        WHEN prior_count = 0 THEN 'unknown'
        WHEN prior_max >= was_price THEN 'supported'
        ELSE 'unsupported' END AS verdict"""
    trailing_stats = add_trailing_count_and_max(
        observations, groups, "run_at", "price", CLAIM_PERIOD
    )
    return trailing_stats.where("on_offer").selectExpr(
        *STORE_PRODUCT_KEY,
        "run_at",
        "price",
        "was_price",
        "prior_count",
        "prior_max AS prior_high",
        verdict_sql,
    )
