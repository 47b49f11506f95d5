"""Incremental loading of each crawl's products into the typed archives used for price analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import BUNDLED_FEED, Feed
from aislemill.functions.paging import COUNT_PAGE
from aislemill.functions.prices import is_valid_price
from aislemill.functions.times import utc_now
from aislemill.operators.copies import deduplicate
from aislemill.operators.groups import SkewAwareGroups
from aislemill.plans.load.feed_jobs import FeedTarget, for_each_feed
from aislemill.plans.load.settings import IngestSettings
from aislemill.session import task_count
from aislemill.sinks.namespace import Namespace
from aislemill.sources.records import bundled_products, results_products
from aislemill.sources.responses import CATEGORY_KEY, REQUEST_KEY, usable
from aislemill.sources.tables import read_table
from aislemill.storage import materialize

ARCHIVE_TABLE = "archive"

_LISTING_KEY = ["run_id", "store_id", "run_at", "slug"]

_PAGES_PER_TASK = 10_000

# The product ID, barcode and price columns of each feed's archive.
_MAIN_COLUMNS = {
    "bundled": ("stockcode", "barcode", "instore_price"),
    "results": ("product_id", "gtin", "pricing.now"),
}


def append_to_archive(
    namespace: Namespace, feed: Feed, manifest: DataFrame, responses: DataFrame
) -> None:
    """Append the products of every load in the manifest, current or not, with new record IDs.

    Pages already in the archive are skipped, so redelivery is idempotent. The anti join uses only
    key columns, so only the bodies of new pages are shuffled.
    """
    loads = manifest.where("row_count > 0")
    loads = loads.selectExpr(
        *CATEGORY_KEY, "run_id", "store_id", "fetched_at AS run_at", "page_count"
    )
    existing_df = namespace.read(ARCHIVE_TABLE)
    min_run_id = loads.agg(F.min("run_id")).first()[0]
    archived_keys = (
        existing_df.where(F.col("run_id") >= min_run_id)
        .select(*_LISTING_KEY, "page")
        .distinct()
    )
    attempts = responses.where(F.col("page") > COUNT_PAGE)
    final_attempts = attempts.groupBy(*REQUEST_KEY).agg(
        F.max("response_id").alias("response_id")
    )
    pending_pages = (
        final_attempts.join(loads, CATEGORY_KEY)
        .where("page <= page_count")
        .join(archived_keys, archived_keys.columns, "left_anti")
    )
    pages = usable(_join_response_bodies(materialize(pending_pages), attempts), feed)

    products = (
        bundled_products(pages)
        if feed.name == BUNDLED_FEED.name
        else results_products(pages)
    )
    record_id = (
        F.monotonically_increasing_id()
        + existing_df.agg(F.zeroifnull(F.max("record_id"))).first()[0]
        + 1
    )
    namespace.append(
        ARCHIVE_TABLE,
        products.withColumns({"record_id": record_id, "loaded_at": utc_now()}),
    )


def _join_response_bodies(pages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Join each page to its response status and body. The join and deduplication share one shuffle."""
    num_pages = pages.count()
    join_keys = [*REQUEST_KEY, "response_id"]
    num_partitions = task_count(pages.sparkSession, num_pages, _PAGES_PER_TASK)
    bodies = (
        (attempts if num_pages else attempts.limit(0))
        .select(*join_keys, "status", "body")
        .repartition(num_partitions, *join_keys)
    )
    return bodies.join(
        pages.repartition(num_partitions, *join_keys).hint("shuffle_hash"), join_keys
    ).dropDuplicates(join_keys)


def summarize_listings(archive: DataFrame, feed: Feed) -> DataFrame:
    """Count each listing's ``records``, distinct ``products`` and ``codes``, and compute its ``mean_price``."""
    product, barcode, price = map(F.col, _MAIN_COLUMNS[feed.name])
    value_cols = (
        product.alias("product"),
        barcode.alias("code"),
        F.when(is_valid_price(price), price).alias("price"),
    )
    records = SkewAwareGroups.measure(archive, _LISTING_KEY).gather(
        archive.select(*_LISTING_KEY, *value_cols)
    )
    # Two distinct counts would shuffle every record three times. Expanding each record into a
    # product row and a barcode row preserves the existing partitioning.
    expand_sql = """inline(array(
        struct(product, NULL AS code, price, 1 AS n), struct(NULL AS product, code, NULL AS price, 0 AS n)))"""
    partial_aggs = (
        records.selectExpr(*_LISTING_KEY, expand_sql)
        .groupBy(*_LISTING_KEY, "product", "code")
        .agg(
            F.sum("n").alias("n"),
            F.sum("price").alias("prices"),
            F.count("price").alias("priced"),
        )
    )
    return partial_aggs.groupBy(*_LISTING_KEY).agg(
        F.sum("n").alias("records"),
        F.count("product").alias("products"),
        F.count("code").alias("codes"),
        F.try_divide(F.sum("prices"), F.sum("priced")).alias("mean_price"),
    )


def archive_crawls(
    spark: SparkSession, data_dir: str, target: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Ingest both feeds, append their products to each feed's ``archive``, and summarise its listings.

    A new archive is seeded from the feed's products table. All crawls are delivered ``deliveries``
    times, so the summary demonstrates that the load is idempotent.
    """

    def archive_feed(feed: Feed) -> DataFrame:
        namespace = Namespace.for_job(spark, feed.name, target)
        if not namespace.exists(ARCHIVE_TABLE):
            seed_df = read_table(spark, data_dir, f"{feed.name}_products")
            namespace.replace(ARCHIVE_TABLE, deduplicate(seed_df, ["record_id"]))
        feed_target = FeedTarget(data_dir, IngestSettings(feed), namespace)
        for _ in range(deliveries):
            append_to_archive(
                namespace,
                feed,
                feed_target.ingest().manifest,
                read_table(spark, data_dir, feed.pages_table),
            )
        return summarize_listings(namespace.read(ARCHIVE_TABLE), feed)

    return for_each_feed(spark, archive_feed)
