"""Salted join for keys that have many rows on both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislemill.operators.evaluation import prevent_broadcast
from aislemill.operators.groups import join_per_group
from aislemill.session import parallelism
from aislemill.storage import materialize

# Target number of left rows per tile (salt bucket) of a join key. Each tile is joined by one task.
TILE_ROWS = 256


def tiled_join(
    left: DataFrame, right: DataFrame, join_key: str, left_id: str
) -> DataFrame:
    """Perform a many-to-many join, salting each frequent key across as many tasks as it needs.

    AQE only sees the size of a join's input, so it cannot detect this skew in the output.
    """
    tile_counts = left.groupBy(join_key).agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("_tiles")
    )
    tile_counts, join_keys = materialize(tile_counts.where("_tiles > 1")), [join_key]
    if not tile_counts.isEmpty():
        left_salt = F.expr(f"pmod(xxhash64({left_id}), coalesce(_tiles, 1))")
        right_salts = F.expr("explode(sequence(0, coalesce(_tiles, 1) - 1))")
        left, right = (
            join_per_group(df, tile_counts, [join_key], "left")
            .withColumn("_tile", salt)
            .drop("_tiles")
            for df, salt in ((left, left_salt), (right, right_salts))
        )
        join_keys.append("_tile")
    left, right = (
        df.repartition(parallelism(df.sparkSession), *join_keys) for df in (left, right)
    )
    return left.join(prevent_broadcast(right), join_keys).drop(*join_keys)
