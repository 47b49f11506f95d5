"""Typed product rows extracted from the crawled pages, and their canonical schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import BUNDLED_FEED, RESULTS_FEED
from aislemill.functions.products import LOCATIONS, canonical_category, product_id
from aislemill.functions.text import capitalize_words
from aislemill.session import run_concurrently
from aislemill.sinks.json_folders import read_json_lines, write_json_folders
from aislemill.sinks.namespace import Namespace
from aislemill.sources.records import bundled_products, results_products
from aislemill.sources.responses import (
    REQUEST_KEY,
    check_responses,
    get_final_pages,
    usable,
)
from aislemill.sources.tables import read_table
from aislemill.storage import stage

RECORD_KEY = [*REQUEST_KEY, "bundle_pos", "item_pos"]


def _move_columns_first(df: DataFrame, *leading_cols: str) -> DataFrame:
    return df.select(
        *leading_cols, *[name for name in df.columns if name not in leading_cols]
    )


def scan_products_bundled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per product on the bundled feed's valid pages, with its source position."""
    pages = usable(
        get_final_pages(read_table(spark, data_dir, "bundled_pages"), "store_id"),
        BUNDLED_FEED,
    )
    products = bundled_products(pages).drop(
        "response_id", "barcodes", "additional_attributes"
    )
    return _move_columns_first(products, *RECORD_KEY)


def scan_products_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per product on the results feed's valid pages, excluding ad tiles."""
    pages = usable(
        get_final_pages(read_table(spark, data_dir, "results_pages"), "store_id"),
        RESULTS_FEED,
    )
    return _move_columns_first(
        results_products(pages).drop("response_id", "pricing"), *REQUEST_KEY, "item_pos"
    )


def to_canonical_records(
    products: DataFrame, store: str = BUNDLED_FEED.name
) -> DataFrame:
    """Map typed bundled products to the 14-field canonical schema shared by all retailers."""
    return products.select(
        *RECORD_KEY,
        product_id(F.col("stockcode"), F.col("barcode")).alias("id"),
        F.lit(store).alias("store"),
        "name",
        capitalize_words("brand").alias("brand"),
        F.expr("instore_price AS price"),
        F.expr("instore_was_price AS org_price"),
        F.array(canonical_category(F.col("slug"))).alias("category_ids"),
        F.expr("get(details_image_paths, 0) AS image_path"),
        F.expr(
            "CASE WHEN instore_has_cup_price THEN lower(instore_cup_string) END AS cup_price"
        ),
        F.expr("lower(unit) AS unit"),
        F.expr("lower(package_size) AS package_size"),
        F.expr("barcodes AS barcode"),
        F.expr("true AS is_available"),
        F.lit(list(LOCATIONS)).alias("locations"),
    )


def canonical_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Normalise the bundled feed's products and export them as JSON, partitioned by category.

    The category folders are written under ``products``. Invalid final attempts go to the table
    ``unusable_responses`` with their ``verdict``. Returns the records as read back from the files.
    """
    namespace = Namespace.for_job(spark, "canonical", target)
    output_path = f"{namespace.location}/products"
    final_pages = get_final_pages(read_table(spark, data_dir, "bundled_pages"))
    validated_pages = check_responses(final_pages, BUNDLED_FEED).selectExpr(
        *REQUEST_KEY,
        "if(verdict = 'ok', document, NULL) AS document",
        "if(verdict = 'ok', NULL, struct(response_id, status, body, verdict)) AS problem",
    )
    # Parse every page in a single pass, staging either its typed products or its validation error.
    staged_df = stage(
        bundled_products(validated_pages, keep_empty=True).drop("additional_attributes")
    )
    records = to_canonical_records(staged_df.where("item_pos IS NOT NULL"))
    invalid_responses = staged_df.where("problem IS NOT NULL").select(
        *REQUEST_KEY, "problem.*"
    )
    run_concurrently(
        spark,
        [
            lambda: write_json_folders(records, output_path),
            lambda: namespace.report("unusable_responses", invalid_responses),
        ],
    )
    parsed_record = F.from_json("line", records.drop("slug").schema).alias("stored")
    exported_df = read_json_lines(spark, output_path).select("slug", parsed_record)
    return exported_df.select("slug", "stored.*").select(*records.columns)
