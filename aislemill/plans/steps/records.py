"""Steps that transform captured responses into clean product records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import BUNDLED_FEED, FEEDS, RESULTS_FEED, Feed, union_feeds
from aislemill.functions import naming, products, text
from aislemill.functions.json_values import to_compact_json
from aislemill.functions.paging import COUNT_PAGE
from aislemill.operators.evaluation import spread
from aislemill.operators.flatten import flatten_structs, nans_to_nulls
from aislemill.operators.groups import join_adaptively
from aislemill.operators.union import union_with_schema_drift
from aislemill.plans.extract.products import (
    RECORD_KEY,
    to_canonical_records,
    scan_products_bundled,
)
from aislemill.sources import responses
from aislemill.sources.categories import get_kept_categories
from aislemill.sources.records import (
    RECORD_TYPE_SQL,
    bundled_products,
    scan_bundles,
    scan_records,
)
from aislemill.sources.responses import CATEGORY_KEY, REQUEST_KEY
from aislemill.sources.tables import read_table


def _read_usable_pages(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    pages = responses.get_final_pages(read_table(spark, data_dir, feed.pages_table))
    return responses.usable(pages, feed)


def split_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate responses and flag those with HTTP status 200 as ``accepted``."""
    responses_df = union_feeds(
        lambda feed: read_table(spark, data_dir, feed.pages_table)
    )
    deduplicated_df = responses_df.select(
        "feed", "response_id", *REQUEST_KEY, "status"
    ).distinct()
    return deduplicated_df.withColumn("accepted", responses.is_success())


def scan_bundles_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bundle on the usable bundled pages as unflattened JSON."""
    bundles = scan_bundles(_read_usable_pages(spark, data_dir, BUNDLED_FEED))
    return bundles.select(*REQUEST_KEY, "bundle_pos", "bundle")


def filter_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out ads from the results feed and return each full product record as JSON."""
    records = scan_records(
        _read_usable_pages(spark, data_dir, RESULTS_FEED), RESULTS_FEED
    )
    product_records = records.where(responses.is_product(RESULTS_FEED, RECORD_TYPE_SQL))
    return product_records.select(
        *REQUEST_KEY, "item_pos", to_compact_json("record").alias("record")
    )


def attach_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bundled products to the kept categories, adding the category name and description."""
    categories = (
        get_kept_categories(read_table(spark, data_dir, "category_lists"), BUNDLED_FEED)
        .groupBy(*CATEGORY_KEY)
        .agg(F.min_by("label", "category_pos").alias("description"))
        .withColumn("category_name", naming.category_name("slug"))
    )
    product_records = scan_products_bundled(spark, data_dir).select(
        *RECORD_KEY, "stockcode"
    )
    return join_adaptively(product_records, categories, CATEGORY_KEY)


def skip_empty_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's kept categories that have at least one product on a usable page."""
    category_lists = read_table(spark, data_dir, "category_lists")

    def get_non_empty_categories(feed: Feed) -> DataFrame:
        pages = read_table(spark, data_dir, feed.pages_table).where(
            F.col("page") > COUNT_PAGE
        )
        pages = responses.summarize_pages(spread(pages), feed).where(
            "verdict = 'ok' AND products > 0"
        )
        categories = (
            get_kept_categories(category_lists, feed).select(*CATEGORY_KEY).distinct()
        )
        return categories.join(
            pages.select(*CATEGORY_KEY).distinct(), CATEGORY_KEY, "left_semi"
        )

    return union_feeds(get_non_empty_categories)


def union_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both feeds' extracted pages by column name, filling missing columns with null."""
    feed_dfs = [
        flatten_structs(read_table(spark, data_dir, f"{feed}_products")).withColumn(
            "feed", F.lit(feed)
        )
        for feed in FEEDS
    ]
    combined_df = union_with_schema_drift(feed_dfs)
    return combined_df.toDF(*[name.replace(".", "_") for name in combined_df.columns])


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN prices with null in the bundled records. A name equal to the string "NaN" is preserved."""
    records = nans_to_nulls(read_table(spark, data_dir, "bundled_products"))
    return records.select("record_id", "name", "instore_price", "instore_was_price")


def canonical_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the canonical record for every product on the usable bundled pages, without exporting it."""
    return to_canonical_records(
        bundled_products(_read_usable_pages(spark, data_dir, BUNDLED_FEED))
    )


def product_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the canonical id for each distinct stockcode and barcode pair in the bundled records."""
    codes = (
        read_table(spark, data_dir, "bundled_products")
        .select("stockcode", "barcode")
        .distinct()
    )
    return codes.withColumn(
        "id", products.product_id(F.col("stockcode"), F.col("barcode"))
    )


def capitalize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the capitalization of each distinct brand value in the bundled records."""
    brands = read_table(spark, data_dir, "bundled_products").select("brand").distinct()
    return brands.withColumn("capitalized", text.capitalize_words("brand"))
