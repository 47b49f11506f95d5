"""Entity resolution for products, within and across retailers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import BUNDLED_FEED, RESULTS_FEED, Feed
from aislemill.functions.barcodes import parse_gtin, is_valid_gtin
from aislemill.functions.text import remove_spaces, words
from aislemill.operators.components import connected_components
from aislemill.operators.evaluation import with_columns_evaluated_once
from aislemill.operators.groups import join_adaptively
from aislemill.operators.prefix_filter import set_similarity_join
from aislemill.plans.catalog.products import get_latest_product_attributes
from aislemill.session import run_concurrently
from aislemill.sources.listings import (
    PRODUCT_KEY,
    read_all_listings,
    read_feed_listings,
)
from aislemill.storage import materialize

NAME_SIMILARITY_THRESHOLD = 0.5


def product_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one identity to all product keys that are transitively linked by shared valid barcodes.

    The graph's nodes are barcodes, and edges connect barcodes of the same product. A barcode shared
    by many products therefore stays a single node, and only products with multiple barcodes add edges.
    """
    listings = read_all_listings(spark, data_dir).where("product_key IS NOT NULL")
    codes = with_columns_evaluated_once(
        listings.select(*PRODUCT_KEY, "code").distinct(), gtin=parse_gtin("code")
    )
    valid_gtin = F.when(is_valid_gtin("gtin"), F.col("gtin")).alias("gtin")
    codes = materialize(codes.select(*PRODUCT_KEY, valid_gtin))
    product_nodes = codes.groupBy(*PRODUCT_KEY).agg(F.min("gtin").alias("node"))
    edges = join_adaptively(codes, product_nodes, PRODUCT_KEY).where("gtin != node")
    components = connected_components(
        materialize(edges.selectExpr("node AS a", "gtin AS b").distinct())
    )

    labeled = product_nodes.join(components, "node", "left")
    labeled = materialize(
        labeled.select(*PRODUCT_KEY, F.coalesce("component", "node").alias("component"))
    )
    with_barcode = labeled.where("component IS NOT NULL")
    root = F.min(F.struct(*PRODUCT_KEY)).alias("root")
    barcode_counts = components.groupBy("component").agg(F.count("*").alias("barcodes"))
    clusters = with_barcode.groupBy("component").agg(
        root, F.count("*").alias("members")
    )
    clusters = clusters.join(barcode_counts, "component", "left").fillna(1, "barcodes")
    clustered = join_adaptively(with_barcode, clusters, ["component"])
    without_barcode = labeled.where("component IS NULL").withColumns(
        {"root": F.struct(*PRODUCT_KEY), "members": F.lit(1), "barcodes": F.lit(0)}
    )
    return clustered.unionByName(without_barcode).selectExpr(
        *PRODUCT_KEY,
        "root.feed AS root_feed",
        "root.product_key AS root_key",
        "members",
        "barcodes",
    )


def build_match_attributes(listings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each product's normalized ``brand`` and ``size``, and its non-brand name ``tokens``."""
    attributes = get_latest_product_attributes(
        listings, ["name", "brand", "package_size", *extra_columns]
    )
    tokenized = with_columns_evaluated_once(
        attributes, brand_words=words("brand"), name_words=words("name")
    )
    return tokenized.select(
        "product_key",
        F.array_join("brand_words", " ").alias("brand"),
        remove_spaces(F.lower("package_size")).alias("size"),
        F.sort_array(F.array_except("name_words", "brand_words")).alias("tokens"),
        *extra_columns,
    )


def match_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each bundled product's best match at the other retailer by brand, pack size and name."""

    def load_products(feed: Feed) -> DataFrame:
        attributes = build_match_attributes(read_feed_listings(spark, data_dir, feed))
        matchable = attributes.where(
            "brand != '' AND size IS NOT NULL AND size(tokens) > 0"
        )
        return materialize(
            matchable.select(
                "product_key", F.struct("brand", "size").alias("block"), "tokens"
            )
        )

    def deduplicate_products(products: DataFrame) -> DataFrame:
        """Collapse products with identical match keys so that they are compared only once."""
        min_product_key = F.min("product_key").alias("set_id")
        return products.groupBy(*match_keys).agg(
            min_product_key, F.count("*").alias("products")
        )

    match_keys = ["block", "tokens"]
    bundled_products, results_products = run_concurrently(
        spark, [partial(load_products, feed) for feed in (BUNDLED_FEED, RESULTS_FEED)]
    )
    best_matches = (
        set_similarity_join(
            deduplicate_products(bundled_products),
            deduplicate_products(results_products),
            NAME_SIMILARITY_THRESHOLD,
        )
        .select(
            "left.block",
            F.sort_array("left.tokens").alias("tokens"),
            "right",
            "similarity",
        )
        .groupBy(*match_keys)
        .agg(
            F.expr(
                "min_by(`right`.set_id, struct(-similarity, `right`.set_id)) AS product_id"
            ),
            F.max("similarity").alias("similarity"),
            F.sum("right.products").alias("candidates"),
        )
    )
    matched = join_adaptively(bundled_products, best_matches, match_keys)
    return matched.selectExpr(
        "product_key AS stockcode", "product_id", "similarity", "candidates"
    )
