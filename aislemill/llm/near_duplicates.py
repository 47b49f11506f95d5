"""Near-duplicate removal with b-bit MinHash, verifying every edge against the full shingle sets.

1. Compute all signatures in one pass, and deduplicate texts with identical shingle sets.
2. Documents that share an LSH band are candidates. Those with a high enough estimated similarity
   are connected into candidate groups. Up to this point, only band keys and signatures are shuffled.
3. Fetch the texts of each candidate group and link them by exact Jaccard similarity.
4. The connected components of the verified edges are the near-duplicate groups.

Steps 2 and 3 emit spanning forests instead of all pairs, and split large groups into bounded blocks.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislemill.llm import arrays
from aislemill.llm.batches import (
    ColumnBatch,
    expand_struct,
    apply_text_udf,
    sanitize_text,
)
from aislemill.llm.linking import SimilarityPredicate, build_similarity_edges
from aislemill.llm.minhash import BitMinHash, ShingleSets
from aislemill.operators.components import connected_components
from aislemill.operators.evaluation import prevent_broadcast
from aislemill.operators.groups import join_per_group
from aislemill.storage import stage

# Target size of the block that a single task processes at a time.
BLOCK_DOCUMENTS = 8192
BLOCK_BYTES = 4 * 2**20

_SIGNATURE_SCHEMA = (
    "n_shingles BIGINT, fingerprint BINARY, signature BINARY, bands ARRAY<BIGINT>"
)


def group_near_duplicates(
    docs: DataFrame, minhash: BitMinHash = BitMinHash()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in a connected component of near-duplicates, and only that document
    is kept. Full texts are compared. Rows with null text, no words or a null id are not linked to
    anything and are kept. Rows that share an id are treated as one document, with the edges of all
    their texts. Other columns are ignored.
    """
    signature_col = apply_text_udf(
        "text", partial(_compute_signatures, minhash), _SIGNATURE_SCHEMA
    )
    signatures = stage(
        docs.select(F.col("doc_id").cast("long"), expand_struct(signature_col))
    )
    valid_docs = signatures.where("doc_id IS NOT NULL AND n_shingles > 0")
    agg_exprs = [
        F.first(name).alias(name) for name in ("n_shingles", "signature", "bands")
    ]
    distinct_docs = stage(
        valid_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), *agg_exprs
        )
    )
    exact_matches = valid_docs.selectExpr("fingerprint", "doc_id AS b").join(
        distinct_docs.selectExpr("fingerprint", "doc_id AS a"), "fingerprint"
    )
    edges = _verify_candidates(
        _find_candidate_groups(distinct_docs, minhash), docs, minhash
    )
    components = connected_components(
        stage(edges.unionByName(exact_matches.where("a != b").select("a", "b")))
    )
    labelled = signatures.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.selectExpr(
        "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
    )
    return labelled.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, minhash: BitMinHash = BitMinHash()
) -> DataFrame:
    """Keep one row, with all its columns, from each group found by :func:`group_near_duplicates`.

    If several rows share a kept id, one whose text sorts last is kept. All rows with a null id are kept.
    """
    groups = group_near_duplicates(docs, minhash).where("doc_id IS NOT NULL")
    affected_ids = stage(
        groups.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = join_per_group(
        rows, affected_ids.select("doc_id"), ["doc_id"], "left_anti"
    )
    duplicate_ids = affected_ids.where("kept").select("doc_id")
    if not duplicate_ids.isEmpty():
        candidates = join_per_group(rows, duplicate_ids, ["doc_id"], "left_semi")
        representatives = candidates.groupBy("doc_id").agg(
            F.max_by("row", sanitize_text("row.text")).alias("row")
        )
        deduplicated = deduplicated.unionByName(representatives)
    return deduplicated.select("row.*")


def _compute_signatures(minhash: BitMinHash, texts: pa.Array) -> ColumnBatch:
    shingle_sets = ShingleSets.of(texts, minhash.shingle_words)
    minima = minhash.minima(shingle_sets)
    checksums = [
        shingle_sets.reduce(np.add, hashes)
        for hashes in (shingle_sets.hashes, arrays.mix64(shingle_sets.hashes))
    ]
    return {
        "n_shingles": shingle_sets.sizes,
        "fingerprint": [row.tobytes() for row in np.column_stack(checksums)],
        "signature": [row.tobytes() for row in minhash.signatures(minima)],
        "bands": arrays.list_array(
            minhash.band_keys(minima).ravel(), np.arange(len(texts) + 1) * minhash.bands
        ),
    }


def _find_candidate_groups(distinct_docs: DataFrame, minhash: BitMinHash) -> DataFrame:
    """Assign a ``group`` to each ``doc_id`` that may have a near-duplicate. Near-duplicates share a group."""

    def make_estimate_predicate(batch: pa.RecordBatch) -> SimilarityPredicate:
        packed, _ = arrays.to_byte_buffers(batch["signature"])
        signatures = packed.view(np.uint64).reshape(len(batch), minhash.bits, -1)
        return (
            lambda query, candidates: minhash.estimate(
                signatures[query], signatures[candidates]
            )
            >= minhash.least_estimate
        )

    buckets = distinct_docs.select(
        F.explode("bands").alias("group"),
        "doc_id",
        F.lit(1 / BLOCK_DOCUMENTS).alias("weight"),
    )
    edges = build_similarity_edges(
        buckets, distinct_docs.select("doc_id", "signature"), make_estimate_predicate
    )
    return connected_components(stage(edges)).selectExpr(
        "node AS doc_id", "component AS group"
    )


def _verify_candidates(
    candidate_groups: DataFrame, docs: DataFrame, minhash: BitMinHash
) -> DataFrame:
    """Return edges that span the components formed by exact Jaccard similarity within each candidate group."""

    def make_exact_predicate(batch: pa.RecordBatch) -> SimilarityPredicate:
        shingle_sets = ShingleSets.of(batch["text"], minhash.shingle_words)
        signatures = minhash.signatures(minhash.minima(shingle_sets))

        def is_similar(query: int, candidates: np.ndarray) -> np.ndarray:
            is_match = (
                minhash.estimate(signatures[query], signatures[candidates])
                >= minhash.least_estimate
            )
            likely_matches = candidates[is_match]
            intersection = shingle_sets.intersections(query, likely_matches)
            union = (
                shingle_sets.sizes[query]
                + shingle_sets.sizes[likely_matches]
                - intersection
            )
            is_match[np.flatnonzero(is_match)] = (intersection > 0) & (
                100 * intersection >= minhash.percent * union
            )
            return is_match

        return is_similar

    candidate_docs = join_per_group(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
        candidate_groups,
        ["doc_id"],
    )
    weight = F.greatest(
        F.octet_length("text") / BLOCK_BYTES, F.lit(1 / BLOCK_DOCUMENTS)
    )
    texts = candidate_docs.select(
        "group", "doc_id", sanitize_text("text").alias("text")
    ).distinct()
    texts = stage(texts.withColumn("weight", weight))
    return build_similarity_edges(
        texts.drop("text"),
        prevent_broadcast(texts.select("doc_id", "text")),
        make_exact_predicate,
    )
