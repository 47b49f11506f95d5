"""Exact distinct counts that pre-aggregate ids into bitmaps to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_distinct_ids(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Count the distinct integer ``ids`` and the total ``rows`` in each group.

    Up to 64 consecutive ids are packed into one bitmap. When a group's ids are sequential, this
    shuffles far fewer rows than a plain distinct count.
    """
    bitmaps = df.groupBy(*keys, F.shiftright(id_col, 6)).agg(
        F.expr(f"bit_or(shiftleft(1L, int(`{id_col}` & 63))) AS mask"),
        F.count("*").alias("rows"),
    )
    return bitmaps.groupBy(*keys).agg(
        F.sum(F.bit_count("mask")).alias("ids"), F.sum("rows").alias("rows")
    )
