"""Deduplication optimized for wide rows with few duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislemill.operators.groups import fits_broadcast
from aislemill.session import task_count
from aislemill.storage import materialize


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like ``dropDuplicates``, but sort only the rows with duplicate keys.

    Duplicate keys are detected by hash. As long as the duplicate hashes are small enough to
    broadcast, the remaining rows are not shuffled.
    """
    key_hash = F.xxhash64(*keys)
    hashes = df.select(key_hash.alias("_key")).repartition(
        task_count(df.sparkSession, df.count()), "_key"
    )
    duplicate_hashes = materialize(
        hashes.groupBy("_key").count().where("count > 1").drop("count")
    )
    join_args = duplicate_hashes.hint(
        "broadcast" if fits_broadcast(duplicate_hashes) else "shuffle_hash"
    ), key_hash == F.col("_key")
    deduplicated_df = df.join(*join_args, "left_semi").dropDuplicates(list(keys))
    return df.join(*join_args, "left_anti").unionByName(deduplicated_df)
