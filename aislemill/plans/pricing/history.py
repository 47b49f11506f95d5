"""Price history reconstructed from successive full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislemill.feeds import RESULTS_FEED
from aislemill.functions.prices import is_valid_price
from aislemill.functions.times import week_of
from aislemill.operators.changes import diff_consecutive_versions
from aislemill.operators.groups import SkewAwareGroups
from aislemill.operators.latest import get_latest_records
from aislemill.operators.ordered import OrderedGroups, adjacent_value, add_run_ids
from aislemill.sinks.namespace import Namespace
from aislemill.sources.listings import (
    STORE_PRODUCT_KEY,
    read_feed_listings,
    read_shelf_prices,
)
from aislemill.sources.quantities import with_pack_size


def price_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write ``price_history``, an SCD Type 2 table of prices per store and product.

    Validity periods have no overlaps or gaps. The current period has a null ``valid_to``.
    """
    prices = read_shelf_prices(spark, data_dir)
    groups = SkewAwareGroups.measure(prices, STORE_PRODUCT_KEY)
    observations = (
        groups.gather(prices)
        .groupBy(*STORE_PRODUCT_KEY, "run_at")
        .agg(F.min("price").alias("price"))
    )
    ordered_groups = OrderedGroups.of(observations, groups, ["run_at"])
    periods = (
        add_run_ids(
            ordered_groups.fold(after={"next_at": adjacent_value("run_at")}), "price"
        )
        .groupBy(*STORE_PRODUCT_KEY, "stretch")
        .agg(
            F.min("run_at").alias("valid_from"),
            F.max_by("next_at", "run_at").alias("valid_to"),
            F.max("run_at").alias("last_seen"),
            F.min("price").alias("price"),
            F.count("*").alias("observations"),
        )
        .drop("stretch")
    )
    return Namespace.for_job(spark, "pricing", target).replace("price_history", periods)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results-feed products added, removed or repriced since a category's previous load."""
    price = F.when(is_valid_price(F.col("price")), F.col("price")).alias("price")
    series_keys = ["store_id", "slug"]
    listings = read_feed_listings(spark, data_dir, RESULTS_FEED).select(
        *series_keys, "run_at", "product_key", price
    )
    changes = diff_consecutive_versions(
        listings, series_keys, ["run_at"], "product_key", "price", "repriced"
    )
    return changes.selectExpr(
        *series_keys,
        "run_at",
        "product_key AS product_id",
        "previous.run_at AS previous_run_at",
        "change",
        "old_value AS old_price",
        "new_value AS new_price",
    )


def weekly_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekly price series per store and product, forward-filling missing weeks."""
    closing_price = F.expr("max(struct(run_at, -price AS negated)) AS closing")
    grouped_by_week = read_shelf_prices(spark, data_dir).groupBy(
        *STORE_PRODUCT_KEY, week_of("run_at").alias("first")
    )
    # Each window partition has one row per week, so its size is bounded by the date range.
    next_observed_week = F.lead("first").over(
        Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("first")
    )
    span_days = F.coalesce(F.datediff(next_observed_week, "first"), F.lit(1))
    return (
        grouped_by_week.agg(closing_price)
        .withColumn("span", span_days)
        .withColumn("days", F.expr("explode(sequence(0, span - 1, 7))"))
        .selectExpr(
            *STORE_PRODUCT_KEY,
            "date_add(first, days) AS week",
            "-closing.negated AS price",
            "closing.run_at AS observed_at",
            "days > 0 AS carried",
        )
    )


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained weekly price index per category, with a base of 100.

    Each link is the geometric mean of the price ratios of products that the same store priced in
    both weeks, so assortment changes don't affect the index.
    """
    item_keys = ["slug", *STORE_PRODUCT_KEY]
    # Partitions of both windows have one row per week, so their size is bounded by the date range.
    item_window = Window.partitionBy(*item_keys).orderBy("week")
    category_window = Window.partitionBy("slug").orderBy("week")
    is_consecutive = F.datediff("week", F.lag("week").over(item_window)) == 7
    log_change = F.when(
        is_consecutive, F.col("log_price") - F.lag("log_price").over(item_window)
    )
    links = (
        read_shelf_prices(spark, data_dir)
        .groupBy(*item_keys, week_of("run_at").alias("week"))
        .agg(F.ln(F.min("price")).alias("log_price"))
        .withColumn("change", log_change)
        .groupBy("slug", "week")
        .agg(
            F.count("change").alias("matched"),
            F.zeroifnull(F.avg("change")).alias("log_link"),
        )
    )
    chained_index = 100 * F.exp(F.sum("log_link").over(category_window))
    return links.withColumns(
        {"link": F.exp("log_link"), "price_index": chained_index}
    ).drop("log_link")


def pack_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shrinkflation: runs in which a store's pack size decreased but its price did not."""
    prices = read_shelf_prices(spark, data_dir)
    groups = SkewAwareGroups.measure(prices, STORE_PRODUCT_KEY)
    prices_with_size = with_pack_size(groups.gather(prices), "package_size").where(
        "amount > 0"
    )
    pack_struct = F.struct("measure", "amount", "price").alias("new")
    observations = prices_with_size.select(
        *STORE_PRODUCT_KEY, "run_at", "record_id", pack_struct
    )
    observations = get_latest_records(
        observations, [*STORE_PRODUCT_KEY, "run_at"], ["record_id"]
    )
    return (
        OrderedGroups.of(observations, groups, ["run_at"])
        .fold(before={"old": adjacent_value("new")})
        .rows.where(
            "new.measure = old.measure AND new.amount < old.amount AND new.price >= old.price"
        )
        .selectExpr(
            *STORE_PRODUCT_KEY,
            "run_at",
            "new.measure",
            "old.amount AS old_amount",
            "new.amount AS new_amount",
            "old.price AS old_price",
            "new.price AS new_price",
            "try_divide(new.price / new.amount, old.price / old.amount) AS unit_price_ratio",
        )
    )
