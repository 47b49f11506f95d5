"""Read extracted product records, mapping both feeds' columns to a common schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import Feed, union_feeds
from aislemill.functions.prices import is_valid_price
from aislemill.sources.tables import read_table

PRODUCT_KEY = ["feed", "product_key"]
STORE_PRODUCT_KEY = ["store_id", "stockcode"]

# When a product has multiple listings, the latest by these columns takes precedence.
RECENCY_ORDER = ["run_at", "record_id"]

_LINEAGE_COLUMNS = ("record_id", "run_id", "store_id", "run_at", "slug", "page")
_DESCRIPTION_COLUMNS = ("name", "brand", "package_size")

_FEED_COLUMN_ALIASES = {
    "bundled": (
        "stockcode AS product_key",
        "barcode AS code",
        "instore_price AS price",
        "instore_was_price AS was_price",
    ),
    "results": (
        "product_id AS product_key",
        "gtin AS code",
        "pricing.now AS price",
        "pricing.was AS was_price",
    ),
}


def read_feed_listings(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read one feed's records with the common ``product_key``, ``code``, ``price`` and ``was_price`` columns."""
    records_df = read_table(spark, data_dir, f"{feed.name}_products")
    return records_df.selectExpr(
        *_LINEAGE_COLUMNS, *_DESCRIPTION_COLUMNS, *_FEED_COLUMN_ALIASES[feed.name]
    )


def read_all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union both feeds' records, adding a ``feed`` column."""
    return union_feeds(lambda feed: read_feed_listings(spark, data_dir, feed))


def with_shelf_price(records_df: DataFrame) -> DataFrame:
    """Filter to bundled records with a stockcode and a valid price, exposing ``price`` and ``was_price``."""
    valid_df = records_df.where(
        F.isnotnull("stockcode") & is_valid_price(F.col("instore_price"))
    )
    return valid_df.withColumnsRenamed(
        {"instore_price": "price", "instore_was_price": "was_price"}
    )


def read_shelf_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored bundled records and apply :func:`with_shelf_price`."""
    return with_shelf_price(read_table(spark, data_dir, "bundled_products"))
