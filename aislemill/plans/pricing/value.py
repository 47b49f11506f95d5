"""Unit prices (per kilogram, litre or piece) and price distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislemill.functions.prices import is_valid_price
from aislemill.plans.load.snapshots import newest_snapshots
from aislemill.sources.listings import read_all_listings
from aislemill.sources.quantities import with_unit_price
from aislemill.sources.tables import read_table

TOP_VALUE_COUNT = 3
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bundled record's shelf label into a price per kilogram, litre or piece."""
    records = read_table(spark, data_dir, "bundled_products").where(
        "instore_has_cup_price"
    )
    labels = records.select("record_id", "instore_cup_string").distinct()
    return with_unit_price(labels, "instore_cup_string").drop("instore_cup_string")


def best_value_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest products by unit price per store, current category and base unit."""
    latest_df = newest_snapshots(read_table(spark, data_dir, "bundled_products"))
    labelled_df = latest_df.where("stockcode IS NOT NULL AND instore_has_cup_price")
    group_cols = ["store_id", "slug", "base_unit"]
    # Spark pushes the row_number limit down, so each task applies it before the shuffle.
    rank_window = Window.partitionBy(*group_cols).orderBy("unit_price", "stockcode")
    return (
        with_unit_price(labelled_df, "instore_cup_string")
        .where("unit_price > 0")
        .groupBy(*group_cols, "stockcode")
        .agg(F.round(F.min("unit_price"), 4).alias("unit_price"))
        .select(
            *group_cols,
            F.row_number().over(rank_window).alias("place"),
            "stockcode",
            "unit_price",
        )
        .where(F.col("place") <= TOP_VALUE_COUNT)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per feed and category, using bounded memory."""
    listings = read_all_listings(spark, data_dir).where(is_valid_price(F.col("price")))
    estimates = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_exprs = [
        f"estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return (
        listings.select("feed", "slug", "record_id", "price")
        .distinct()
        .groupBy("feed", "slug")
        .agg(F.count("*").alias("records"), estimates.alias("estimates"))
        .selectExpr("feed", "slug", "records", *quantile_exprs)
    )
