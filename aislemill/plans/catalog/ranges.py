"""Product assortment analytics by category, brand and store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislemill.functions.text import capitalize_words
from aislemill.functions.times import week_of
from aislemill.operators.minhash import find_similar_large_sets
from aislemill.sinks.namespace import Namespace
from aislemill.sources.listings import read_all_listings
from aislemill.sources.tables import read_table
from aislemill.storage import materialize

TOP_BRANDS = 5
RANGE_SIMILARITY_THRESHOLD = 0.75

# Sketches of 2^15 registers take 16 KB and have a standard error of 0.6%.
SKETCH_BITS = 15


def _read_products_with_stockcode(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bundled_products").where(
        "stockcode IS NOT NULL"
    )


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product overlap for each ordered pair of categories in the bundled feed.

    Products are pre-aggregated by their set of categories, so pairs are generated from the few
    distinct sets rather than once per product.
    """
    product_categories = materialize(
        _read_products_with_stockcode(spark, data_dir)
        .select("stockcode", "slug")
        .distinct()
    )
    category_sizes = product_categories.groupBy("slug").count()
    overlap_counts = (
        product_categories.groupBy("stockcode")
        .agg(F.sort_array(F.collect_list("slug")).alias("slugs"))
        .where("size(slugs) > 1")
        .groupBy("slugs")
        .count()
        .withColumn("slug", F.explode("slugs"))
        .withColumn("other_slug", F.expr("explode(array_remove(slugs, slug))"))
        .groupBy("slug", "other_slug")
        .agg(F.sum("count").alias("shared"))
    )
    return (
        overlap_counts.join(category_sizes.toDF("slug", "size"), "slug")
        .join(category_sizes.toDF("other_slug", "other_size"), "other_slug")
        .selectExpr(
            "slug",
            "other_slug",
            "shared",
            "shared / size AS coverage",
            "shared / (size + other_size - shared) AS jaccard",
        )
    )


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five brands by product count, with their shares, per retailer and category."""
    category_key = ["feed", "slug"]
    listings = read_all_listings(spark, data_dir).where("product_key IS NOT NULL")
    distinct_listings = materialize(
        listings.select(*category_key, "brand", "product_key").distinct()
    )
    product_count = F.count_distinct("product_key")
    category_sizes = distinct_listings.groupBy(*category_key).agg(
        product_count.alias("size")
    )
    # Spark pushes the row_number limit down into each task, before the shuffle.
    rank_window = Window.partitionBy(*category_key).orderBy(F.desc("products"), "brand")
    return (
        distinct_listings.where(F.col("brand").rlike(r"(?U)\S"))
        .groupBy(*category_key, capitalize_words("brand").alias("brand"))
        .agg(product_count.alias("products"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= TOP_BRANDS)
        .join(category_sizes, category_key)
        .selectExpr(
            *category_key, "place", "brand", "products", "products / size AS share"
        )
    )


def approx_range_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct products and store listings over a cube of category and week.

    One HyperLogLog sketch per metric, category and week is stored in the ``range_sketches`` table.
    Subtotals and the grand total are unions of the stored sketches, which avoids a second scan.
    """
    sketch_inputs = {
        "products": F.col("stockcode"),
        "listings": F.xxhash64("store_id", "stockcode"),
    }
    sketches = (
        _read_products_with_stockcode(spark, data_dir)
        .groupBy("slug", week_of("run_at").alias("week"))
        .agg(
            *[
                F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in sketch_inputs.items()
            ]
        )
    )
    stored_sketches = Namespace.for_job(spark, "catalog", target).replace(
        "range_sketches", sketches
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in sketch_inputs
    ]
    return stored_sketches.cube("slug", "week").agg(*estimates)


def similar_store_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stores with near-identical assortments, where one crawl could cover both."""
    store_products = _read_products_with_stockcode(spark, data_dir).selectExpr(
        "store_id AS set_id", "stockcode AS item"
    )
    return find_similar_large_sets(store_products, RANGE_SIMILARITY_THRESHOLD).toDF(
        "store_a", "store_b", "shared", "jaccard"
    )
