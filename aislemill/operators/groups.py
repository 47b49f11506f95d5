"""Skew-aware grouping and joins that detect hot keys with too many rows for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislemill.operators.evaluation import prevent_broadcast
from aislemill.session import parallelism, task_count
from aislemill.storage import materialize

SAMPLE_FRACTION = 0.005
MIN_HOT_ROWS = 20_000
MAX_HOT_GROUPS = 10_000

# A group is hot if its row count exceeds this fraction of an average task's rows.
HOT_TASK_SHARE = 0.5

# Maximum size of a table that is broadcast in full, measured as serialized JSON.
BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class SkewAwareGroups:
    """Grouping key columns and the hashes of their hot (skewed) values.

    Hot groups only affect how work is distributed across tasks, never the result.

    Attributes:
        tasks: Number of tasks needed to bound the rows per task; None if one per core is enough.
    """

    keys: tuple[str, ...]
    hot_hashes: tuple[int, ...] = ()
    tasks: int | None = None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        derived_keys: Mapping[str, Column] | None = None,
    ) -> SkewAwareGroups:
        """Detect hot groups from a sample of the key columns.

        At most ``MAX_HOT_GROUPS`` are tracked, so any omitted group holds under 0.01% of the rows.
        Pass expensive key expressions as ``derived_keys`` to evaluate them only on the sample.
        """
        sample = df.sample(SAMPLE_FRACTION, seed=0).withColumns(
            dict(derived_keys or {})
        )
        counts = (
            sample.select(F.xxhash64(*keys).alias("hash"))
            .rollup("hash")
            .count()
            .where(f"hash IS NULL OR count >= {MIN_HOT_ROWS * SAMPLE_FRACTION}")
            .orderBy(F.desc("count"), "hash")
            .limit(MAX_HOT_GROUPS + 1)
        )
        group_sizes = dict(counts.collect())
        spark = df.sparkSession
        sample_size = group_sizes.pop(None, 0)
        hot_threshold = HOT_TASK_SHARE * sample_size / parallelism(spark)
        hot_hashes = tuple(
            key_hash for key_hash, size in group_sizes.items() if size > hot_threshold
        )
        tasks = task_count(spark, sample_size / SAMPLE_FRACTION)
        return cls(
            tuple(keys),
            hot_hashes,
            tasks if tasks > spark.sparkContext.defaultParallelism else None,
        )

    def refine(self, df: DataFrame, extra_keys: Sequence[str]) -> SkewAwareGroups:
        """Subdivide the groups by ``extra_keys``. A subgroup can only be hot if its parent is."""
        keys = (*self.keys, *extra_keys)
        return (
            SkewAwareGroups.measure(df, keys)
            if self.hot_hashes
            else SkewAwareGroups(keys, tasks=self.tasks)
        )

    @property
    def is_hot(self) -> Column:
        """Whether a row belongs to a hot group."""
        keys = ", ".join(f"`{key}`" for key in self.keys)
        hashes = ", ".join(f"{value}L" for value in self.hot_hashes)
        return F.expr(f"xxhash64({keys}) IN ({hashes})" if hashes else "false")

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by the keys so that downstream aggregations and windows share one shuffle.

        Skipped if any group is hot, so that the next aggregation can partially aggregate before
        its shuffle and partition by its own, finer-grained keys.
        """
        return df if self.hot_hashes else self.deal(df, self.keys)

    def deal(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition by ``keys`` into partitions with a bounded row count.

        Spark would size them by compressed bytes, but sorts and aggregations need far more memory.
        """
        return (
            df.repartition(self.tasks, *keys) if self.tasks else df.repartition(*keys)
        )

    def join(
        self, df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``df`` to a lookup table with at most one row per group (inner or any left join).

        Rows in hot groups are not shuffled. Their matching lookup rows, at most
        ``MAX_HOT_GROUPS``, are broadcast instead.
        """
        keys = list(self.keys)
        if not self.hot_hashes:
            return df.join(lookup_df, keys, how)
        is_hot = self.is_hot
        hot_joined = df.where(is_hot).join(
            F.broadcast(lookup_df.where(is_hot)), keys, how
        )
        return df.where(~is_hot).join(lookup_df, keys, how).unionByName(hot_joined)


def join_adaptively(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow ``df`` to a table with at most one row per key, relying on AQE to handle skew.

    Nothing is computed eagerly. AQE splits a skewed key only if both sides come directly from the
    join's own shuffle, so ``lookup_df`` is rebalanced to discard any partitioning from an aggregation.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized DataFrame is small enough to broadcast."""
    (size_bytes,) = df.selectExpr(
        "zeroifnull(sum(octet_length(to_json(struct(*)))))"
    ).first()
    return size_bytes <= BROADCAST_BYTES


def join_per_group(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a wide ``df`` to a table with at most one row per key, avoiding a shuffle if possible.

    The lookup table is materialized and measured first. If it is small it is broadcast in full;
    otherwise only its rows for hot groups are broadcast.
    """
    lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return SkewAwareGroups.measure(df, keys).join(df, prevent_broadcast(lookup_df), how)
