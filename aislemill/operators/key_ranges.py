"""Range-partitioned storage for repeated lookups that each read a narrow range of keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislemill.operators.latest import get_latest_records
from aislemill.storage import materialize, stage

_RANGE_COLUMN = "key_range"


@dataclass(frozen=True)
class KeyRanges:
    """``rows`` partitioned on disk by key range, with each range's min and max key in ``extents``."""

    rows: DataFrame
    extents: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of_latest(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        num_ranges: int,
    ) -> KeyRanges:
        """Store the latest record per key. One shuffle both deduplicates and range-partitions."""
        latest = get_latest_records(
            df.repartitionByRange(num_ranges, *keys), keys, order_by
        )
        staged = stage(
            latest.withColumn(_RANGE_COLUMN, F.spark_partition_id()),
            _RANGE_COLUMN,
            compression="zstd",
        )
        key = F.struct(*keys)
        extents = staged.groupBy(_RANGE_COLUMN).agg(
            F.min(key).alias("lowest"), F.max(key).alias("highest")
        )
        return cls(staged, materialize(extents), tuple(keys))

    def around(self, lookup_keys_df: DataFrame) -> DataFrame:
        """Read only the partitions that overlap the min-to-max key range of ``lookup_keys_df``."""
        key = F.struct(*self.keys)
        bounds = lookup_keys_df.agg(F.min(key).alias("start"), F.max(key).alias("stop"))
        overlapping = self.extents.join(
            F.broadcast(bounds), F.expr("lowest <= stop AND highest >= start")
        )
        range_ids = [
            range_id for (range_id,) in overlapping.select(_RANGE_COLUMN).collect()
        ]
        return self.rows.where(F.col(_RANGE_COLUMN).isin(range_ids)).drop(_RANGE_COLUMN)
