"""A Parquet table that supports batch upserts, with a write cost that scales with the batch size."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislemill.session import empty_dataframe
from aislemill.sinks.commits import CommitMarker

# Number of similarly sized deltas that triggers their compaction into one.
FAN_IN = 8


class _Delta(NamedTuple):
    folder: int
    rows: int


class MergeTable:
    """A merge-on-read table with atomic, exactly-once batch commits.

    Each batch is reduced, written as a delta and then committed, so a crash leaves the previous
    state readable. Compaction is size-tiered: only similarly sized deltas are merged, so a row is
    rewritten a logarithmic number of times and a small batch never rewrites a large table.

    Args:
        schema: The schema as a DDL string. Files are sorted by the first column for data skipping.
        combine: Reduces rows to their merged state. Must be commutative and associative: the
            result must not depend on row order or on which rows were already reduced.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._combine = combine
        self._note = CommitMarker(spark, path)

    @property
    def last_batch(self) -> int:
        """The id of the last committed batch, or -1 if there is none."""
        return self._note.content.get("batch", -1)

    def read(self) -> DataFrame:
        """Return the committed state of the table."""
        deltas = self._deltas("deltas")
        return (
            self._reduce(self._scan(deltas)) if len(deltas) > 1 else self._scan(deltas)
        )

    def merge(self, batch_id: int, df: DataFrame) -> None:
        """Upsert ``df``, unless this batch is already committed."""
        if batch_id <= self.last_batch:
            return
        committed_deltas = self._deltas("deltas")
        # A folder is reused only once neither the current nor the previous commit references it.
        used_folders = {
            delta.folder for delta in (*committed_deltas, *self._deltas("earlier"))
        }
        free_folders = (folder for folder in count() if folder not in used_folders)
        deltas = [
            delta
            for delta in (*committed_deltas, self._write(df, next(free_folders)))
            if delta.rows
        ]
        while to_compact := _select_compaction_tier(deltas):
            compacted = self._write(self._scan(to_compact), next(free_folders))
            deltas = [
                delta
                for delta in (*deltas, compacted)
                if delta.rows and delta not in to_compact
            ]
        self._note.commit(batch=batch_id, deltas=deltas, earlier=committed_deltas)

    def _deltas(self, marker_key: str) -> list[_Delta]:
        return [_Delta(*delta) for delta in self._note.content.get(marker_key, ())]

    def _reduce(self, df: DataFrame) -> DataFrame:
        return self._combine(df).select(*self.columns)

    def _scan(self, deltas: list[_Delta]) -> DataFrame:
        if not deltas:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(self._folder(delta.folder) for delta in deltas)
        )

    def _write(self, df: DataFrame, folder: int) -> _Delta:
        observation = Observation()
        sorted_df = self._reduce(df).sortWithinPartitions(self.columns[0])
        sorted_df.observe(observation, F.expr("count(*) AS `rows`")).write.mode(
            "overwrite"
        ).parquet(self._folder(folder))
        return _Delta(folder, observation.get["rows"])

    def _folder(self, number: int) -> str:
        return f"{self.path}/delta-{number}"


def _select_compaction_tier(deltas: list[_Delta]) -> list[_Delta]:
    """Return the first size tier with at least ``FAN_IN`` deltas, if any. Each tier spans a factor of ``FAN_IN``."""
    tiers = defaultdict(list)
    for delta in deltas:
        tiers[int(math.log(delta.rows, FAN_IN))].append(delta)
    return next((tier for tier in tiers.values() if len(tier) >= FAN_IN), [])
