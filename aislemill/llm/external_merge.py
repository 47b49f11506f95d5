"""Distributed external merge sort of lines (Knuth, TAOCP 3, sections 5.4.1 and 5.4.6).

Each input partition is sorted into a run. Sampled splitters range-partition all runs into shards,
and the runs are shuffled in blocks. Each shard's task does a k-way merge with a loser tree.
A run's next block is needed exactly when the last line of its previous block has been emitted,
so blocks are sorted by that line and only one block per run is held in memory.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislemill.llm.batches import ColumnBatch, map_batches
from aislemill.session import parallelism

Item = TypeVar("Item")

SHARD_LINES = 500_000
BLOCK_LINES = 256
SAMPLES_PER_SHARD = 100
BATCH_LINES = 4096


class _Block(NamedTuple):
    """Consecutive lines of a run in one shard. ``follows`` is the run's preceding line in that shard, if any."""

    shard: int
    follows: str | None
    is_last: bool
    lines: list[str]


def merge_runs(runs: DataFrame, shard_lines: int = SHARD_LINES) -> DataFrame:
    """Return each ``line`` with its ``shard`` and ``position`` in the shard, which define the global sort order.

    Duplicate lines are preserved and land in the same shard, so lines should have a distinguishing
    suffix to avoid skew.

    Args:
        runs: DataFrame with a non-null ``line`` column. It is scanned three times.
    """
    blocks = map_batches(
        runs.select("line").sortWithinPartitions("line"),
        partial(
            _split_run_into_blocks,
            _sample_shard_boundaries(runs, shard_lines),
            BLOCK_LINES,
        ),
        "shard INT, follows STRING, is_last BOOLEAN, lines ARRAY<STRING>",
    )
    sorted_blocks = blocks.repartition("shard").sortWithinPartitions(
        "shard", "follows", F.element_at("lines", -1)
    )
    return map_batches(
        sorted_blocks, _merge_shards, "shard INT, position BIGINT, line STRING"
    )


def loser_tree_merge(runs: list[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each line.

    Run ``i`` is leaf ``len(runs) + i``, and node ``n`` has children ``2n`` and ``2n + 1``.
    """
    num_runs = len(runs)
    if not num_runs:
        return
    heads = [next(run, None) for run in runs]

    def precedes(run_index: int, other_index: int) -> bool:
        return heads[other_index] is None or (
            heads[run_index] is not None and heads[run_index] <= heads[other_index]
        )

    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _sample_shard_boundaries(runs: DataFrame, shard_lines: int) -> list[str]:
    """Return the lower bound of every shard except the first. Sampling affects only shard balance."""
    num_lines = runs.count()
    num_shards = max(math.ceil(num_lines / shard_lines), parallelism(runs.sparkSession))
    sample = runs.select("line").sample(
        min(SAMPLES_PER_SHARD * num_shards / max(num_lines, 1), 1.0), seed=0
    )
    partitioned_sample = sample.repartitionByRange(num_shards, "line").withColumn(
        "shard", F.spark_partition_id()
    )
    return sorted(
        line
        for _, line in partitioned_sample.groupBy("shard").agg(F.min("line")).collect()
    )[1:]


def _batched(items: Iterable[Item], size: int) -> Iterator[list[Item]]:
    iterator = iter(items)
    while chunk := list(islice(iterator, size)):
        yield chunk


def _split_run_into_blocks(
    splitters: list[str], block_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    def iter_blocks() -> Iterator[_Block]:
        run = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
        for shard, lines_in_shard in groupby(run, partial(bisect_right, splitters)):
            chunks = _batched(lines_in_shard, block_lines)
            previous_line, lines = None, next(chunks)
            for next_lines in chunks:
                yield _Block(shard, previous_line, False, lines)
                previous_line, lines = lines[-1], next_lines
            yield _Block(shard, previous_line, True, lines)

    for block_batch in _batched(iter_blocks(), math.ceil(BATCH_LINES / block_lines)):
        yield dict(zip(_Block._fields, zip(*block_batch)))


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    blocks = (
        _Block(*(cell.as_py() for cell in row))
        for batch in batches
        for row in zip(*batch.columns)
    )
    for shard, shard_blocks in groupby(blocks, attrgetter("shard")):
        for indexed_lines in _batched(
            enumerate(loser_tree_merge(_open_run_readers(shard_blocks))), BATCH_LINES
        ):
            positions, lines = zip(*indexed_lines)
            yield {"shard": [shard] * len(lines), "position": positions, "line": lines}


def _open_run_readers(blocks: Iterator[_Block]) -> list[Iterator[str]]:
    """Return a line iterator for each run.

    ``blocks`` must start with the first block of every run. After that, each reader pulls the next
    block from the shared iterator when it exhausts its current one.
    """
    first_blocks = []
    for block in blocks:
        if block.follows is not None:
            blocks = chain([block], blocks)
            break
        first_blocks.append(block)

    def read_run(block: _Block) -> Iterator[str]:
        yield from block.lines
        while not block.is_last:
            block = next(blocks)
            yield from block.lines

    return [read_run(block) for block in first_blocks]
