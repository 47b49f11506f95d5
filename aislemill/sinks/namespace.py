"""A catalog namespace of Parquet tables that can be overwritten atomically.

Each table has two directories, called slots. A new version is written to the inactive slot, which
a commit marker then activates. This lets a table be rebuilt from its own rows, keeps the previous
version readable after an interrupted write, and lets later sessions find tables without a metastore.
Large tables can be partitioned, with two slots per partition, so a write can replace only some partitions.
A namespace assumes a single writer at a time.
"""

from __future__ import annotations

import hashlib
import logging
import re
import unicodedata
from collections.abc import Callable, Collection, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislemill.functions.lookup import lookup
from aislemill.operators.flatten import quoted
from aislemill.session import run_concurrently
from aislemill.sinks.commits import CommitMarker
from aislemill.storage import Location, unique_folder_path

logger = logging.getLogger(__name__)

LOAD_METHODS = ("overwrite",)
MAX_TABLES = 100_000

# Partition columns (directory levels) of a partitioned table.
PART, SLOT = "table_part", "table_slot"

# Otherwise Spark shreds variants into one column per key, inferred per file, and reassembles them on every read.
_NO_VARIANT_SHREDDING_CONF = {"spark.sql.variant.inferShreddingSchema": "false"}


def check_load_method(load_method: str) -> None:
    if load_method not in LOAD_METHODS:
        raise ValueError(
            f"unknown load method {load_method!r}; use one of {LOAD_METHODS}"
        )


def to_catalog_name(name: str) -> str:
    """Normalize a name to a catalog identifier of lowercase ASCII word characters.

    Any other characters are stripped, and a hash suffix is then added to avoid collisions.
    """
    lowercased = name.lower()
    if re.fullmatch(r"[a-z0-9_]{1,128}", lowercased):
        return lowercased
    sanitized = re.sub(r"[^a-z0-9_]", "", unicodedata.normalize("NFKD", lowercased))
    return f"{sanitized[:100]}_{_digest(lowercased)}"


def catalog_name_column(table: Column | str, tables: Sequence[str]) -> Column:
    """Apply :func:`to_catalog_name` to a column whose values are all in ``tables``."""
    return lookup(table, {name: to_catalog_name(name) for name in tables})


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Namespace:
    """Tables that share a catalog namespace and a directory. The namespace is created if missing."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = to_catalog_name(name)
        self.location = Location(spark, str(location)).uri
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS `{self.name}` LOCATION {_sql_string_literal(self.location)}"
        )
        self._notes: dict[str, CommitMarker] = {}
        self._register_stored_tables()

    @classmethod
    def for_job(
        cls, spark: SparkSession, label: str, target: str | None = None
    ) -> Namespace:
        """Return a job's output namespace, under ``target`` or at a unique path in the shared directory."""
        location = f"{target}/{label}" if target else unique_folder_path(spark, label)
        return cls(spark, f"{label}_{_digest(location)}", location)

    def identifier(self, table: str) -> str:
        """Return the table's quoted, namespace-qualified SQL identifier."""
        return f"`{self.name}`.`{to_catalog_name(table)}`"

    def exists(self, table: str) -> bool:
        return bool(self._note(table).content)

    def properties(self, table: str) -> dict[str, Any]:
        """Return the properties of the table's current version, or an empty dict if it doesn't exist."""
        return self._note(table).content.get("properties", {})

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given ``partitions``. Later appends are not visible."""
        if not self.exists(table):
            raise KeyError(f"there is no table {table} in {self.location}")
        part_paths = self._part_folders(table)
        paths = [
            part_paths[part]
            for part in part_paths.keys()
            & set(part_paths if partitions is None else partitions)
        ]
        reader = self.spark.read.schema(self._schema(table))
        df = reader.parquet(
            *sorted(paths) if part_paths else [self._current_folder(table)]
        )
        return df.limit(0) if self.properties(table).get("never_written") else df

    def replace(self, table: str, df: DataFrame, **properties: Any) -> DataFrame:
        """Overwrite the table's data and schema with ``df``, even if it is empty, and read it back."""
        df.write.mode("overwrite").parquet(self._next_folder(table))
        self._switch(table, df.schema, properties)
        return self.read(table)

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_col: Column,
        partitions: Collection[str],
        **properties: Any,
    ) -> None:
        """Atomically overwrite the given partitions, leaving the files of all others untouched.

        The table takes the schema of ``df``. Columns missing from other partitions are read as null.

        Args:
            partition_col: Each row's partition value, a string of word characters and hyphens.
            partitions: The distinct values of ``partition_col``.
        """
        active_slots = self._note(table).content.get("parts", {})
        next_slots = {name: 1 - active_slots.get(name, 1) for name in partitions}
        slot_one_values = ", ".join(
            f"'{name}'" for name in ["", *filter(next_slots.get, next_slots)]
        )
        routed_df = df.withColumn(PART, partition_col).withColumn(
            SLOT, F.expr(f"int({PART} IN ({slot_one_values}))")
        )
        writer = routed_df.write.mode("overwrite").options(
            partitionOverwriteMode="dynamic", **_NO_VARIANT_SHREDDING_CONF
        )
        writer.partitionBy(PART, SLOT).parquet(self._table_folder(table))
        self._note(table).commit(
            name=table,
            parts=active_slots | next_slots,
            schema=df.schema.jsonValue(),
            properties=properties,
        )
        self._register(table)

    def load(
        self,
        table: str,
        df: DataFrame,
        load_method: str = "overwrite",
        **properties: Any,
    ) -> int:
        """Overwrite the table's data and schema and return the row count. Empty input leaves it unchanged."""
        check_load_method(load_method)
        row_count = self._write_counted(table, df)
        if row_count:
            self._switch(table, df.schema, properties)
        return row_count

    def report(self, table: str, rejected_df: DataFrame) -> int:
        """Write rejected rows to the table, log a warning if there are any, and return the row count."""
        row_count = self._write_counted(table, rejected_df)
        self._switch(table, rejected_df.schema, {})
        if row_count:
            logger.warning(
                "%d rows were set aside in %s", row_count, self.identifier(table)
            )
        return row_count

    def resume(self, table: str, tag: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Reuse the table if an earlier attempt committed it with this ``tag``; otherwise rebuild it."""
        if self.properties(table).get("tag") == tag:
            return self.read(table)
        return self.replace(table, build(), tag=tag)

    def load_routed(self, df: DataFrame, column: str, tables: Sequence[str]) -> None:
        """Overwrite multiple tables in one pass, routing each row to the table named in ``column``.

        ``tables`` must be the distinct values of the column. All other tables are left unchanged.
        """
        next_slots = {table: str(self._free_slot(table)) for table in tables}
        partition_cols = {
            "table": catalog_name_column(column, tables),
            "slot": lookup(column, next_slots),
        }
        writer = df.withColumns(partition_cols).drop(column).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            *partition_cols
        ).parquet(self.location)
        schema = df.drop(column).schema
        run_concurrently(
            self.spark, [partial(self._switch, table, schema, {}) for table in tables]
        )

    def read_routed(self, column: str, tables: Sequence[str]) -> DataFrame:
        """Read tables that share a schema in a single scan, with each row's source table in ``column``."""
        reader = self.spark.read.schema(self._schema(tables[0]).add("table", "string"))
        df = reader.option("basePath", self.location).parquet(
            *map(self._current_folder, tables)
        )
        source_table = lookup(
            "table", {to_catalog_name(table): table for table in tables}
        )
        return df.withColumn(column, source_table).drop("table", "slot")

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists(table):
            Location(self.spark, self._next_folder(table)).make_folder()
            self._switch(table, schema, {"never_written": True})

    def append_new(self, table: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only the rows whose key is not yet in the table, making the write idempotent.

        The table is created if missing. Keys must be unique within ``df`` and may contain nulls.
        """
        self.create(table, df.schema)
        join_condition = " AND ".join(
            f"offered.`{name}` <=> kept.`{name}`" for name in key_cols
        )
        self.append(
            table,
            df.alias("offered").join(
                self.read(table).alias("kept"), F.expr(join_condition), "left_anti"
            ),
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append to an existing table, dropping columns that are not in its schema."""
        if self.properties(table).get("never_written"):
            self._note(table).commit(**self._note(table).content | {"properties": {}})
        df.to(self.read(table).schema).write.mode("append").parquet(
            self._current_folder(table)
        )
        self.spark.catalog.refreshTable(self.identifier(table))

    def _note(self, table: str) -> CommitMarker:
        name = to_catalog_name(table)
        if name not in self._notes:
            self._notes[name] = CommitMarker(self.spark, self._table_folder(table))
        return self._notes[name]

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._note(table).content["schema"])

    def _free_slot(self, table: str) -> int:
        return 1 - self._note(table).content.get("slot", 1)

    def _table_folder(self, table: str) -> str:
        return f"{self.location}/table={to_catalog_name(table)}"

    def _part_folders(self, table: str) -> dict[str, str]:
        active_slots = self._note(table).content.get("parts", {})
        return {
            part: f"{self._table_folder(table)}/{PART}={part}/{SLOT}={slot}"
            for part, slot in active_slots.items()
        }

    def _current_folder(self, table: str) -> str:
        return f"{self._table_folder(table)}/slot={1 - self._free_slot(table)}"

    def _next_folder(self, table: str) -> str:
        return f"{self._table_folder(table)}/slot={self._free_slot(table)}"

    def _write_counted(self, table: str, df: DataFrame) -> int:
        observation = Observation()
        observed_df = df.observe(observation, F.expr("count(*) AS `rows`"))
        observed_df.write.mode("overwrite").parquet(self._next_folder(table))
        return observation.get["rows"]

    def _switch(
        self, table: str, schema: StructType, properties: dict[str, Any]
    ) -> None:
        slot = self._free_slot(table)
        self._note(table).commit(
            name=table, slot=slot, schema=schema.jsonValue(), properties=properties
        )
        self._register(table)

    def _register(self, table: str) -> None:
        """Register the committed slot in the catalog. The table is external, so dropping it deletes no files."""
        catalog = self.spark.catalog
        identifier = self.identifier(table)
        if catalog.tableExists(identifier):
            if catalog.getTable(identifier).tableType != "EXTERNAL":
                raise ValueError(
                    f"the catalog has a table {identifier} that was not made here"
                )
            self.spark.sql(f"DROP TABLE {identifier}")
        schema = self._schema(table)
        original_name = self._note(table).content["name"]
        if not (part_paths := self._part_folders(table)):
            catalog.createTable(
                identifier,
                self._current_folder(table),
                "parquet",
                schema,
                description=original_name,
            )
            return
        columns_ddl = "".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}, "
            for field in schema
        )
        self.spark.sql(
            f"""
            CREATE TABLE {identifier} ({columns_ddl}{PART} STRING) USING parquet PARTITIONED BY ({PART})
            LOCATION {_sql_string_literal(self._table_folder(table))} COMMENT {_sql_string_literal(original_name)}"""
        )
        partition_specs = (
            f"PARTITION ({PART} = '{part}') LOCATION {_sql_string_literal(path)}"
            for part, path in part_paths.items()
        )
        self.spark.sql(f"ALTER TABLE {identifier} ADD {' '.join(partition_specs)}")

    def _register_stored_tables(self) -> None:
        dir_names = Location(self.spark, self.location).children()
        for table in (
            name.removeprefix("table=")
            for name in dir_names
            if name.startswith("table=")
        ):
            if self.exists(table):
                self._register(table)
