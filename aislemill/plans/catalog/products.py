"""Consolidation of listings into one record per product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.functions.prices import nan_to_null
from aislemill.functions.products import canonical_category, product_id
from aislemill.functions.text import capitalize_words, normalize_text
from aislemill.operators.latest import get_latest_records
from aislemill.sinks.namespace import Namespace
from aislemill.sources.listings import PRODUCT_KEY, RECENCY_ORDER, read_all_listings
from aislemill.sources.quantities import with_pack_size
from aislemill.sources.tables import read_table


def get_latest_product_attributes(
    listings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` from the latest listing of each ``product_key`` in a single feed."""
    valid_listings = listings.where("product_key IS NOT NULL").select(
        "product_key", *RECENCY_ORDER, *columns
    )
    return get_latest_records(valid_listings, ["product_key"], RECENCY_ORDER).drop(
        *RECENCY_ORDER
    )


def merge_canonical_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical record per bundled product ID, with every category it has appeared in."""
    records = read_table(spark, data_dir, "bundled_products").where(
        "stockcode IS NOT NULL"
    )
    listings = records.select(
        product_id(F.col("stockcode"), F.col("barcode")).alias("id"),
        *RECENCY_ORDER,
        "store_id",
        "slug",
        "name",
        "brand",
        "package_size",
        nan_to_null("instore_price").alias("price"),
        F.get("details_image_paths", 0).alias("image_path"),
    )
    categories = F.sort_array(F.collect_set(canonical_category(F.col("slug"))))
    merged = get_latest_records(
        listings,
        ["id"],
        RECENCY_ORDER,
        category_ids=categories,
        stores=F.count_distinct("store_id"),
    )
    return merged.select(
        "id",
        "category_ids",
        "stores",
        "name",
        capitalize_words("brand").alias("brand"),
        "price",
        F.lower("package_size").alias("package_size"),
        "image_path",
    )


def unified_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write both retailers' products to the ``unified`` table, with normalized brands and sizes."""
    listings = read_all_listings(spark, data_dir).where("product_key IS NOT NULL")
    listings = listings.select(
        *PRODUCT_KEY, *RECENCY_ORDER, "store_id", "name", "brand", "package_size"
    )
    products = get_latest_records(
        listings, PRODUCT_KEY, RECENCY_ORDER, stores=F.count_distinct("store_id")
    )
    unified = with_pack_size(products, "package_size").select(
        *PRODUCT_KEY,
        "name",
        normalize_text("brand").alias("brand_key"),
        "amount",
        "measure",
        "stores",
    )
    return Namespace.for_job(spark, "catalog", target).replace("unified", unified)
