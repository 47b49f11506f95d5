"""Append-only audit log of ingestion runs, stored in a namespace or a relational database."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislemill.sinks.database import Database
from aislemill.sinks.namespace import Namespace
from aislemill.sources.tables import SCHEMAS
from aislemill.storage import materialize

STARTED = "Started"
COMPLETED = "Completed"
ERROR = "Error"
LOG_KEY = ["feed", "run_id", "run_timestamp", "run_status"]
DEFAULT_LOG_TABLE = "run_logs"


def next_run_id_expr() -> Column:
    """Return an aggregate for the maximum run_id of any status plus 1, or 1 if there are no rows."""
    return F.coalesce(F.max("run_id"), F.lit(0)) + 1


class AuditLog(ABC):
    """A log table with a fixed schema and an enforced unique key. The table is created if missing."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read a snapshot of the log. Later appends are not visible in the returned DataFrame."""

    @abstractmethod
    def _append_new(self, df: DataFrame) -> None:
        """Insert the rows whose key is not yet in the log. Keys must be unique within ``df``."""

    def next_run_id(self, feed: str) -> int:
        return (
            self.read().where(F.col("feed") == feed).agg(next_run_id_expr()).first()[0]
        )

    def append(self, batch_df: DataFrame) -> DataFrame:
        """Append the rows with a new key, leaving existing rows unchanged.

        Returns one row per rejected key, meaning a key that already exists or is duplicated within
        the batch, with the number of rejected rows in ``refused_rows``.
        """
        existing_keys_df = self.read().select(*LOG_KEY, F.lit(True).alias("was_stored"))
        deduplicated_df = batch_df.groupBy(*LOG_KEY).agg(
            F.min(F.struct("run_config", "run_log")).alias("texts"),
            F.count("*").alias("copies"),
        )
        self._append_new(deduplicated_df.select(*LOG_KEY, "texts.*"))
        rejected_count_sql = "if(was_stored, copies, copies - 1) AS refused_rows"
        joined_df = deduplicated_df.join(existing_keys_df, LOG_KEY, "left").selectExpr(
            *LOG_KEY, "texts.*", rejected_count_sql
        )
        return joined_df.where("refused_rows > 0")


class RunLog(AuditLog):
    """An audit log backed by a namespace table."""

    def __init__(self, namespace: Namespace, table: str = DEFAULT_LOG_TABLE):
        self.namespace = namespace
        self.table = table
        namespace.create(table, StructType.fromDDL(SCHEMAS["run_logs"]))

    def read(self) -> DataFrame:
        return self.namespace.read(self.table)

    def _append_new(self, df: DataFrame) -> None:
        self.namespace.append_new(self.table, df, LOG_KEY)


class DatabaseRunLog(AuditLog):
    """A single feed's audit log, backed by a table with a primary key in the feed's database schema."""

    def __init__(
        self, spark: SparkSession, database: Database, table: str = DEFAULT_LOG_TABLE
    ):
        self.spark = spark
        self.database = database
        self.table = table
        key_cols = {
            "run_timestamp": "TIMESTAMP",
            "run_id": "BIGINT",
            "run_status": "VARCHAR(255)",
        }
        value_cols = {
            "feed": "VARCHAR(255)",
            "run_config": database.text_type,
            "run_log": database.text_type,
        }
        database.ensure_table(spark, table, key_cols, value_cols)

    def read(self) -> DataFrame:
        return materialize(self._scan())

    def next_run_id(self, feed: str) -> int:
        return self._scan().agg(next_run_id_expr()).first()[0]

    def _append_new(self, df: DataFrame) -> None:
        # Materialize the anti join first so the inserts don't block on the scan's read locks.
        self.database.append(
            self.table, materialize(df.join(self._scan(), LOG_KEY, "left_anti"))
        )

    def _scan(self) -> DataFrame:
        return self.database.read(self.spark, self.table, split_by="run_id")
