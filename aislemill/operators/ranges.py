"""Explode integer ranges of any length into one row per value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislemill.session import parallelism

RANGE_BLOCK_SIZE = 4096


def expand_range(
    df: DataFrame, keys: Sequence[str], first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last``; an empty range yields no rows.

    Ranges are split into blocks and repartitioned by ``keys`` and block start, so a very long range
    is never built as a single array or exploded by a single task.
    """
    with_bounds = df.withColumns(
        {"_first": first.cast("long"), "_last": last.cast("long")}
    )
    blocks = (
        with_bounds.where("_first <= _last")
        .withColumn(
            "_first", F.expr(f"explode(sequence(_first, _last, {RANGE_BLOCK_SIZE}L))")
        )
        .repartition(parallelism(df.sparkSession), *keys, "_first")
    )
    values = F.expr(
        f"explode(sequence(_first, least(_first + {RANGE_BLOCK_SIZE - 1}, _last)))"
    )
    return blocks.withColumn(output_col, values).drop("_first", "_last")
