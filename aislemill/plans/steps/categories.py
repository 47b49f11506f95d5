"""Steps that parse category lists, then filter, number and name the categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislemill.feeds import BUNDLED_FEED, RESULTS_FEED, union_feeds
from aislemill.functions import naming
from aislemill.sources.categories import (
    get_kept_categories,
    add_kept_flag,
    assign_table_names,
    scan_categories,
)
from aislemill.sources.tables import read_table

_CATEGORY_COLUMNS = ["crawl_id", "category_pos", "slug"]


def scan_categories_bundled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level categories from the bundled feed's parseable category lists."""
    categories = scan_categories(
        read_table(spark, data_dir, "category_lists"), BUNDLED_FEED
    )
    return categories.selectExpr(*_CATEGORY_COLUMNS, "node_id", "label AS description")


def scan_categories_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level categories from the results feed's parseable category lists."""
    categories = scan_categories(
        read_table(spark, data_dir, "category_lists"), RESULTS_FEED
    )
    return categories.selectExpr(*_CATEGORY_COLUMNS, "label AS name")


def exclude_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both feeds' categories, excluding those that only duplicate other categories' products."""
    category_lists = read_table(spark, data_dir, "category_lists")
    return union_feeds(
        lambda feed: get_kept_categories(category_lists, feed).select(
            *_CATEGORY_COLUMNS
        )
    )


def category_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kept category's ordinal within its crawl, as it appears in the log text."""
    category_lists = read_table(spark, data_dir, "category_lists")
    flagged_df = union_feeds(
        lambda feed: add_kept_flag(scan_categories(category_lists, feed), feed)
    )
    return assign_table_names(flagged_df.where("kept")).select(
        *_CATEGORY_COLUMNS, "ordinal"
    )


def category_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name and occurrence count of each feed's kept slugs."""
    slug_counts = exclude_categories(spark, data_dir).groupBy("feed", "slug").count()
    named_df = slug_counts.withColumn("category_name", naming.category_name("slug"))
    return named_df.withColumnRenamed("count", "listings")


def table_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table name for each feed's kept slugs."""
    slugs = exclude_categories(spark, data_dir).select("feed", "slug").distinct()
    return slugs.withColumn("table_name", naming.table_name("slug"))
