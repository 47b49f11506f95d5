"""Each store's current product catalog, maintained by incremental upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislemill.functions.prices import nan_to_null
from aislemill.operators.latest import get_latest_records
from aislemill.session import collect_metadata, run_concurrently, task_count
from aislemill.sinks.merge_table import MergeTable
from aislemill.sinks.namespace import Namespace
from aislemill.sources.listings import RECENCY_ORDER, STORE_PRODUCT_KEY
from aislemill.sources.tables import read_table
from aislemill.storage import stage

MAX_MONTHS = 1200

_SCHEMA = """
    store_id BIGINT, stockcode BIGINT, record_id BIGINT, run_at TIMESTAMP_NTZ,
    first_seen TIMESTAMP_NTZ, slug STRING, name STRING, instore_price DOUBLE"""


class CurrentCatalog:
    """The latest listing of every product that each store has ever listed.

    Recency is based on run time rather than arrival time, so batches may arrive late, be replayed
    or be split arbitrarily.
    """

    def __init__(self, output: Namespace):
        self._output = output
        self._table = MergeTable(
            output.spark, f"{output.location}/current", _SCHEMA, _get_latest_listings
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def upsert(self, records: DataFrame) -> None:
        """Upsert one batch of bundled records. Those without a stockcode go to the ``rejects`` table."""
        listings = records.where("stockcode IS NOT NULL").withColumns(
            {
                "first_seen": F.col("run_at"),
                "instore_price": nan_to_null("instore_price"),
            }
        )
        listings = listings.select(*self._table.columns)
        rejects = records.where("stockcode IS NULL").dropDuplicates(["record_id"])
        run_concurrently(
            self._output.spark,
            [
                lambda: self._table.merge(self._table.last_batch + 1, listings),
                lambda: self._output.append_new("rejects", rejects, ["record_id"]),
            ],
        )


def _get_latest_listings(listings: DataFrame) -> DataFrame:
    return get_latest_records(
        listings, STORE_PRODUCT_KEY, RECENCY_ORDER, first_seen=F.min("first_seen")
    )


def _partition_by_month(records: DataFrame) -> DataFrame:
    """Stage the records partitioned by arrival ``month``, so each batch reads only its own partition.

    A partitioned write sorts each task's rows, so they are range-partitioned to bound the task size.
    Only the rejects, which are stored in full, retain the columns outside the catalog schema.
    """
    catalog_columns = [
        name for name in StructType.fromDDL(_SCHEMA).names if name in records.columns
    ]
    listings = records.where("stockcode IS NOT NULL").select(
        *catalog_columns, "loaded_at"
    )
    combined = records.where("stockcode IS NULL").unionByName(
        listings, allowMissingColumns=True
    )
    combined = combined.withColumn(
        "month", F.expr("100 * year(loaded_at) + month(loaded_at)")
    )
    num_partitions = task_count(records.sparkSession, records.count())
    return stage(
        combined.repartitionByRange(
            num_partitions, "month", *STORE_PRODUCT_KEY, "record_id"
        ),
        "month",
    )


def merge_current_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the current catalog one arrival month at a time, and return it.

    The first month is replayed at the end to show that reprocessing an old batch is a no-op.
    """
    catalog = CurrentCatalog(Namespace.for_job(spark, "catalog", target))
    partitioned = _partition_by_month(read_table(spark, data_dir, "bundled_products"))
    months = sorted(
        collect_metadata(partitioned.select("month").distinct(), MAX_MONTHS, "months")
    )
    for (month,) in months + months[:1]:
        catalog.upsert(partitioned.where(F.col("month") == month).drop("month"))
    return catalog.read()
