"""Streaming jobs that ingest products and track category completeness from bundled pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import BUNDLED_FEED
from aislemill.functions.json_values import strict_cast_sql
from aislemill.functions.paging import COUNT_PAGE
from aislemill.operators.evaluation import with_columns_evaluated_once
from aislemill.operators.groups import SkewAwareGroups
from aislemill.operators.latest import get_earliest_records
from aislemill.session import run_concurrently
from aislemill.sources.responses import (
    CATEGORY_KEY,
    REQUEST_KEY,
    check_responses,
    final_attempts,
    record_lists,
    body_if_unusable,
)
from aislemill.streaming.job import StreamingJob

_REQUEST_SCHEMA = "crawl_id BIGINT, slug STRING, page INT"
_PRODUCT_SCHEMA = "bundle_pos INT, item_pos INT, store_id BIGINT, stockcode BIGINT, name STRING, instore_price DOUBLE"


class BundledProducts(StreamingJob):
    """Upserts the products from each page's latest attempt. A later attempt replaces or removes them."""

    sources = ("bundled_pages",)
    arrival_column = "received_at"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        attempt_schema = f"{_REQUEST_SCHEMA}, response_id BIGINT"
        self.pages = self.table(
            "products",
            f"{attempt_schema}, products ARRAY<STRUCT<{_PRODUCT_SCHEMA}>>",
            final_attempts,
        )
        quarantine_schema = f"{attempt_schema}, status INT, body STRING, verdict STRING"
        self.quarantine = self.table(
            "quarantine", quarantine_schema, lambda df: df.distinct()
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        """Parse each page once, keeping its products if it is valid and its raw body otherwise."""
        product_sql = f"""struct(
            bundle_pos, item_pos, store_id, {strict_cast_sql("record.Stockcode", "BIGINT")},
            record.Name, {strict_cast_sql("record.InstorePrice", "DOUBLE")})::STRUCT<{_PRODUCT_SCHEMA}>"""
        bundles_sql = f"transform(lists, (list, bundle_pos) -> transform(list, (record, item_pos) -> {product_sql}))"
        products = F.expr(
            f"if(verdict = 'ok', flatten(array_compact({bundles_sql})), NULL) AS products"
        )
        lists = record_lists(
            BUNDLED_FEED,
            "STRUCT<Stockcode: VARIANT, Name: STRING, InstorePrice: VARIANT>",
        )
        checked_df = with_columns_evaluated_once(
            check_responses(pages, BUNDLED_FEED).drop("products"), lists=lists
        )
        return checked_df.select(
            *REQUEST_KEY,
            "response_id",
            "status",
            body_if_unusable(),
            "verdict",
            products,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pages = batch_df.where(F.col("page") > COUNT_PAGE).select(*self.pages.columns)
        invalid_df = batch_df.where("verdict != 'ok'").select(*self.quarantine.columns)
        run_concurrently(
            self.spark,
            [
                lambda: self.pages.merge(batch_id, pages),
                lambda: self.quarantine.merge(batch_id, invalid_df),
            ],
        )

    def result(self) -> DataFrame:
        return self.pages.read().select(*REQUEST_KEY, F.inline("products"))


class CategoryProgress(StreamingJob):
    """Tracks how many of each category's pages have arrived and when the category became complete."""

    sources = ("bundled_pages",)
    arrival_column = "received_at"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = f"{_REQUEST_SCHEMA}, received_at TIMESTAMP_NTZ, response_id BIGINT, page_count BIGINT"
        order_cols = ["received_at", "response_id"]
        self.arrivals = self.table(
            "arrivals",
            schema,
            lambda df: get_earliest_records(df, REQUEST_KEY, order_cols),
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        return (
            check_responses(pages, BUNDLED_FEED)
            .where("verdict = 'ok'")
            .select(*self.arrivals.columns)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.arrivals.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return progress per category. Only received pages are counted, so a huge reported total adds no cost."""
        arrivals = self.arrivals.read()
        page_counts = arrivals.where(F.col("page") == COUNT_PAGE).select(
            *CATEGORY_KEY, "page_count"
        )
        joined_df = SkewAwareGroups.measure(arrivals, CATEGORY_KEY).join(
            arrivals.drop("page_count"), page_counts
        )
        return (
            joined_df.where(f"page BETWEEN {COUNT_PAGE} AND page_count")
            .groupBy(*CATEGORY_KEY)
            .agg(
                F.expr("try_cast(max(page_count) AS INT) AS expected_pages"),
                F.expr("cast(count(*) - 1 AS INT) AS arrived_pages"),
                F.expr(
                    "if(count(*) > max(page_count), max(received_at), NULL) AS ready_at"
                ),
            )
        )


def stream_ingest_bundled(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the bundled pages into a product table, handling retries, duplicates and restarts."""
    return BundledProducts.replay(spark, data_dir, target).result()


def stream_category_ready(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the bundled pages and return the time at which each category became ready to load."""
    return CategoryProgress.replay(spark, data_dir, target).result()
