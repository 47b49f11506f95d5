"""Build spanning forests of a similarity graph within groups of any size, without materializing all pairs.

Each group is split into blocks of bounded weight, and its pivot (the smallest ``doc_id``) is replicated
to every block. A single task links the members of a block. Members connected to the pivot are thereby
connected across blocks too, so a very large group of near-duplicates takes linear work. Only members
not connected to the pivot are compared with other blocks, so no edge that would change a component is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislemill.llm import arrays
from aislemill.llm.batches import ColumnBatch, map_batches
from aislemill.storage import stage

# Returns a mask of the candidate rows that are similar to a query row. Rows are identified by index within a batch.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]

_MEMBER_SCHEMA = (
    "group BIGINT, doc_id BIGINT, weight DOUBLE, pivot BIGINT, blocks BIGINT"
)


def build_similarity_edges(
    members: DataFrame,
    features: DataFrame,
    make_predicate: Callable[[pa.RecordBatch], SimilarityPredicate],
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all similar pairs within groups.

    Args:
        members: ``group``, ``doc_id`` and ``weight``, the fraction of a block that the document
            occupies. This DataFrame is scanned twice.
        features: ``doc_id`` and the columns that ``make_predicate`` needs.
        make_predicate: Builds the similarity predicate for a batch of members joined with their features.
    """
    group_stats = members.groupBy("group").agg(
        F.min("doc_id").alias("pivot"),
        F.max("doc_id").alias("last"),
        F.ceil(F.sum("weight")).alias("blocks"),
    )
    # Stage the aggregate: Spark can split a skewed join key against a materialized table, but not an aggregate.
    grouped = members.join(
        stage(group_stats.where("pivot < last").drop("last")), "group"
    )
    block_ids = F.when(F.expr("doc_id = pivot"), _block_indices("blocks")).otherwise(
        F.array(_own("blocks"))
    )
    linked = _link_tiles(
        grouped.select("*", F.explode(block_ids).alias("tile")),
        features,
        make_predicate,
    )

    multi_block_members = linked.where("blocks > 1 AND doc_id != pivot")
    unmatched = multi_block_members.where("root != pivot")
    if not unmatched.isEmpty():
        linked = linked.unionByName(
            _link_tiles(
                _tile_unmatched_members(unmatched, multi_block_members),
                features,
                make_predicate,
            )
        )
    return (
        linked.where("root != doc_id").selectExpr("root AS a", "doc_id AS b").distinct()
    )


def _own(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), block_count_col)


def _block_indices(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)


def _tile_unmatched_members(
    unmatched: DataFrame, multi_block_members: DataFrame
) -> DataFrame:
    """Build one tile for each pairing of a block of a group's unmatched members with a block of all its members."""
    block_counts = stage(
        unmatched.groupBy("group").agg(F.ceil(F.sum("weight")).alias("loose_blocks"))
    )
    row_side = unmatched.join(block_counts, "group").select(
        "*", _own("loose_blocks").alias("row")
    )
    row_side = row_side.select("*", F.explode(_block_indices("blocks")).alias("column"))
    column_side = multi_block_members.join(block_counts, "group").select(
        "*", _own("blocks").alias("column")
    )
    column_side = column_side.select(
        "*", F.explode(_block_indices("loose_blocks")).alias("row")
    )
    return row_side.unionByName(column_side).withColumn(
        "tile", F.expr("`row` * blocks + `column`")
    )


def _link_tiles(
    tiled: DataFrame,
    features: DataFrame,
    make_predicate: Callable[[pa.RecordBatch], SimilarityPredicate],
) -> DataFrame:
    """Assign each member a ``root``: the smallest ``doc_id`` in its connected component within the tile."""
    member_cols = ["group", "doc_id", "weight", "pivot", "blocks"]

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in _rebatch_by_tile(batches):
            starts = np.flatnonzero(
                arrays.run_start_mask(batch["tile"].to_numpy())
            ).tolist()
            roots = _find_tile_roots([*starts, len(batch)], make_predicate(batch))
            yield {
                **{name: batch[name] for name in member_cols},
                "root": batch["doc_id"].take(roots),
            }

    joined = tiled.select(*member_cols, F.xxhash64("group", "tile").alias("tile")).join(
        features, "doc_id"
    )
    ordered = joined.repartition("tile").sortWithinPartitions("tile", "doc_id")
    return stage(
        map_batches(ordered, assign_roots, f"{_MEMBER_SCHEMA}, root BIGINT").where(
            "root != doc_id OR blocks > 1"
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input at tile boundaries, so that each batch has roughly the weight of one block."""
    buffer: list[pa.RecordBatch] = []
    buffered_weight, current_tile = 0.0, None
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        starts = np.flatnonzero(arrays.run_start_mask(tiles))
        weights = np.add.reduceat(batch["weight"].to_numpy(), starts)
        offset = 0
        for start, tile, tile_weight in zip(
            starts.tolist(), tiles[starts].tolist(), weights.tolist()
        ):
            if buffered_weight >= 1 and tile != current_tile:
                yield pa.concat_batches([*buffer, batch[offset:start]])
                buffer, buffered_weight, offset = [], 0.0, start
            buffered_weight = buffered_weight + tile_weight
            current_tile = tile
        buffer.append(batch[offset:])
    if buffer:
        yield pa.concat_batches(buffer)


def _find_tile_roots(
    tile_offsets: list[int], is_similar: SimilarityPredicate
) -> np.ndarray:
    """Map each row to the first row of its component within the tile. Already connected rows are not compared."""
    roots = np.arange(tile_offsets[-1])
    for start, end in pairwise(tile_offsets):
        unvisited = np.arange(start, end)
        while len(unvisited) > 1:
            root, unvisited = unvisited[0], unvisited[1:]
            frontier = [root]
            while frontier and len(unvisited):
                is_match = is_similar(frontier.pop(), unvisited)
                neighbors = unvisited[is_match]
                unvisited = unvisited[~is_match]
                roots[neighbors] = root
                frontier += neighbors.tolist()
    return roots
