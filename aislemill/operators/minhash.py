"""Jaccard self-join for sets of any size, using MinHash LSH (Broder 1997) and exact verification."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislemill.operators.groups import join_per_group
from aislemill.operators.tiles import tiled_join
from aislemill.storage import materialize

HASHES_PER_BAND = 5
MISS_PROBABILITY = 0.001

# Target number of set items per row when two sets are compared.
CHUNK_ITEMS = 20_000


def find_similar_large_sets(set_items: DataFrame, threshold: float) -> DataFrame:
    """Find pairs of sets, of any size, with a Jaccard similarity of at least ``threshold``.

    Identical sets are deduplicated by fingerprint before the search. MinHash LSH then generates
    candidate pairs, with a false negative rate of at most ``MISS_PROBABILITY``. Each candidate is
    verified by computing its exact similarity.

    Args:
        set_items: The integer columns ``set_id`` and ``item``; duplicates are ignored.

    Returns:
        The set IDs ``a`` and ``b`` (``a < b``), their intersection size ``shared``, and ``jaccard``.
    """
    set_items = materialize(set_items.select("set_id", "item").distinct())
    hashes_sql = "hex(bit_xor(xxhash64(item, 1))), hex(bit_xor(xxhash64(item, 2)))"
    fingerprint = F.expr(f"concat_ws('-', {hashes_sql}) AS content")
    sets = materialize(
        set_items.groupBy("set_id").agg(fingerprint, F.count("*").alias("size"))
    )
    distinct_sets = sets.groupBy("content", "size").agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("holders")
    )
    distinct_set_items = join_per_group(
        set_items, distinct_sets.select("set_id", "content"), ["set_id"]
    )
    similar_pairs = _find_verified_pairs(
        distinct_set_items.selectExpr("content AS set_id", "item"), threshold
    )
    identical_pairs = distinct_sets.where("holders > 1").selectExpr(
        "content AS a", "content AS b", "size AS shared", "1D AS jaccard"
    )
    return _expand_to_set_pairs(similar_pairs.unionByName(identical_pairs), sets)


def _expand_to_set_pairs(fingerprint_pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand each pair of fingerprints into all pairs of sets with those fingerprints."""
    left = fingerprint_pairs.join(sets.selectExpr("content AS a", "set_id AS one"), "a")
    left = materialize(left.withColumn("same_content", F.expr("a = b")))
    pairs = tiled_join(
        left, sets.selectExpr("content AS b", "set_id AS other"), "b", "one"
    )
    return pairs.where("one < other OR NOT same_content").selectExpr(
        "least(one, other) AS a", "greatest(one, other) AS b", "shared", "jaccard"
    )


def _find_verified_pairs(set_items: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate pairs that meet ``threshold``, comparing sets in chunks to bound row size."""
    candidates = materialize(_find_lsh_candidates(set_items, threshold))
    max_set_size = candidates.agg(F.max(F.greatest("size_a", "size_b"))).first()[0] or 1
    chunk_id = F.pmod(
        F.xxhash64("item"), F.lit(math.ceil(max_set_size / CHUNK_ITEMS))
    ).alias("chunk")
    candidate_ids = candidates.selectExpr("explode(array(a, b)) AS set_id").distinct()
    chunks = (
        join_per_group(set_items, candidate_ids, ["set_id"], "left_semi")
        .groupBy("set_id", chunk_id)
        .agg(F.collect_list("item").alias("items"))
    )
    return (
        candidates.join(chunks.toDF("a", "chunk", "items_a"), "a")
        .join(chunks.toDF("b", "chunk", "items_b"), ["b", "chunk"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.sum(F.size(F.array_intersect("items_a", "items_b"))).alias("shared"))
        .selectExpr(
            "a", "b", "shared", "shared / (size_a + size_b - shared) AS jaccard"
        )
        .where(F.col("jaccard") >= threshold)
    )


def _find_lsh_candidates(set_items: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of sets that share a MinHash band signature and pass the size filter."""
    band_miss_probability = max(1 - threshold**HASHES_PER_BAND, MISS_PROBABILITY)
    num_bands = math.ceil(math.log(MISS_PROBABILITY) / math.log(band_miss_probability))
    minhash_exprs = [
        f"min(xxhash64(item, band, {seed}))" for seed in range(HASHES_PER_BAND)
    ]
    signatures = materialize(
        set_items.withColumn("band", F.expr(f"explode(sequence(1, {num_bands}))"))
        .groupBy("set_id", "band")
        .agg(
            F.expr(f"xxhash64({', '.join(minhash_exprs)}) AS signature"),
            F.count("*").alias("size"),
        )
        .drop("band")
    )
    left = signatures.toDF("a", "signature", "size_a")
    right = signatures.toDF("b", "signature", "size_b")
    return (
        tiled_join(left, right, "signature", "a")
        .where(
            f"a < b AND least(size_a, size_b) >= {threshold} * greatest(size_a, size_b)"
        )
        .distinct()
    )
