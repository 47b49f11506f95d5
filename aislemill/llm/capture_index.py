"""Build a web archive index: all captures globally sorted by URL key and timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislemill.llm.external_merge import SHARD_LINES, merge_runs
from aislemill.llm.urls import url_key
from aislemill.operators.evaluation import with_columns_evaluated_once
from aislemill.operators.groups import join_per_group
from aislemill.storage import stage


def build_cdxj_lines(captures: DataFrame) -> DataFrame:
    """Format each capture as a CDXJ ``line``: URL key, 14-digit timestamp, and all its columns as JSON."""
    key = F.regexp_replace(url_key("url"), r"[\x00-\x20]", "%20")
    timestamp = F.rpad(
        F.regexp_replace(F.coalesce("date", F.lit("")), r"\D", ""), 14, "0"
    )
    return captures.select(
        F.concat_ws(" ", key, timestamp, F.to_json(F.struct("*"))).alias("line")
    )


def build_capture_histories(
    captures: DataFrame, shard_lines: int = SHARD_LINES
) -> DataFrame:
    """Add ``url_key``, ``timestamp``, ``ordinal`` and ``capture_number`` columns to the captures.

    ``ordinal`` is the 0-based position in the global index, and ``capture_number`` is the 1-based
    position in the URL's history. Ties on key and timestamp are broken by the rest of the CDXJ line.
    A URL with very many captures spans several shards. Captures without a URL share the key ``)/``.

    Args:
        captures: Output of ``read_archives``, without payloads. Each partition becomes a sorted run.
    """
    sorted_lines = merge_runs(stage(build_cdxj_lines(captures)), shard_lines)
    split_lines = with_columns_evaluated_once(
        sorted_lines, parts=F.split("line", " ", 3)
    )
    index = stage(
        split_lines.selectExpr(
            "shard",
            "position",
            "parts[0] url_key",
            "parts[1] timestamp",
            "parts[2] json",
        )
    )

    # The unpartitioned window and the broadcast are cheap: they handle one row per shard, not per capture.
    shard_offset = F.sum("count").over(Window.orderBy("shard")) - F.col("count")
    shard_offsets = (
        index.groupBy("shard").count().select("shard", shard_offset.alias("start"))
    )
    with_ordinals = index.join(F.broadcast(shard_offsets), "shard").withColumn(
        "ordinal", F.expr("start + position")
    )
    url_stats = with_ordinals.groupBy("url_key").agg(
        F.min("ordinal").alias("first"), F.count("*").alias("captures")
    )
    with_url_stats = join_per_group(
        with_ordinals, url_stats.where("captures > 1"), ["url_key"], "left"
    )
    return with_columns_evaluated_once(
        with_url_stats, capture=F.from_json("json", captures.schema)
    ).selectExpr(
        "capture.*",
        "url_key",
        "timestamp",
        "ordinal",
        "coalesce(ordinal - first, 0) + 1 AS capture_number",
    )
