"""Streaming jobs for current prices and all-time-low price alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import RESULTS_FEED
from aislemill.functions.paging import COUNT_PAGE
from aislemill.operators.groups import SkewAwareGroups
from aislemill.operators.latest import get_latest_records
from aislemill.operators.ordered import OrderedGroups, lowest
from aislemill.sources.listings import STORE_PRODUCT_KEY, with_shelf_price
from aislemill.sources.records import results_products
from aislemill.sources.responses import usable
from aislemill.storage import Location
from aislemill.streaming.job import StreamingJob

_ALERT_SCHEMA = """
    store_id BIGINT, stockcode BIGINT, loaded_at TIMESTAMP_NTZ, price DOUBLE, previous_low DOUBLE"""

_MAX_LISTED_STORES = 1000


def _min_price() -> Column:
    return F.min("price").alias("price")


class CurrentPrices(StreamingJob):
    """Upserts the most recently fetched price per store and product from the results feed."""

    sources = ("results_pages",)
    arrival_column = "received_at"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = """
            store_id BIGINT, product_id BIGINT, price DOUBLE, was_price DOUBLE,
            fetched_at TIMESTAMP_NTZ, response_id BIGINT, item_pos INT"""
        key_cols = ["store_id", "product_id"]
        order_cols = ["fetched_at", "response_id", "item_pos"]
        self.prices = self.table(
            "prices", schema, lambda df: get_latest_records(df, key_cols, order_cols)
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        products = results_products(
            usable(pages.where(F.col("page") > COUNT_PAGE), RESULTS_FEED)
        )
        valid_prices = products.where("product_id IS NOT NULL AND price > 0")
        return valid_prices.select(*self.prices.columns)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.prices.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        return self.prices.read().drop("item_pos")


class PriceAlerts(StreamingJob):
    """Emits an alert whenever a load prices a product below all of its earlier prices in that store.

    Loads must arrive in ``loaded_at`` order and must not be split across micro-batches.
    """

    sources = ("bundled_products",)
    arrival_column = "loaded_at"
    unused_columns = (
        "barcode",
        "name",
        "brand",
        "instore_cup_string",
        "unit",
        "package_size",
        "details_image_paths",
        "additional_attributes",
    )

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = "store_id BIGINT, stockcode BIGINT, price DOUBLE"
        self.lows = self.table(
            "lows", schema, lambda df: df.groupBy(*STORE_PRODUCT_KEY).agg(_min_price())
        )
        self.alerts = f"{job_dir}/alerts"

    def prepare(self, records: DataFrame) -> DataFrame:
        return with_shelf_price(records).select(
            *STORE_PRODUCT_KEY, "loaded_at", "price"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.lows.last_batch:
            return
        product_groups = SkewAwareGroups.measure(batch_df, STORE_PRODUCT_KEY)
        # Stored minimum prices have a null loaded_at, so they sort before the batch's rows.
        prices = self._lows_of(batch_df).unionByName(batch_df, allowMissingColumns=True)
        min_prices = (
            product_groups.gather(prices)
            .groupBy(*STORE_PRODUCT_KEY, "loaded_at")
            .agg(_min_price())
        )
        ordered_groups = OrderedGroups.of(min_prices, product_groups, ["loaded_at"])
        alert_candidates = ordered_groups.fold(
            before={"previous_low": lowest("price")}
        ).rows
        # Write alerts before updating the stored minimums, so a retried batch rewrites the same alerts.
        writer = alert_candidates.where("price < previous_low").write.mode("overwrite")
        writer.parquet(f"{self.alerts}/batch={batch_id}")
        self.lows.merge(batch_id, batch_df)

    def _lows_of(self, batch_df: DataFrame) -> DataFrame:
        """Read the stored minimum prices, pushing down a store_id filter if the batch has few stores."""
        store_ids = [
            row.store_id
            for row in batch_df.select("store_id")
            .distinct()
            .take(_MAX_LISTED_STORES + 1)
        ]
        min_prices = self.lows.read()
        return (
            min_prices
            if len(store_ids) > _MAX_LISTED_STORES
            else min_prices.where(F.col("store_id").isin(store_ids))
        )

    def result(self) -> DataFrame:
        Location(self.spark, self.alerts).make_folder()
        return self.spark.read.schema(_ALERT_SCHEMA).parquet(self.alerts).drop("batch")


def stream_current_prices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the results pages into a table of latest prices. Late pages never overwrite newer prices."""
    return CurrentPrices.replay(spark, data_dir, target).result()


def stream_price_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the bundled records and return an alert for every new lowest price in a store."""
    return PriceAlerts.replay(spark, data_dir, target).result()
