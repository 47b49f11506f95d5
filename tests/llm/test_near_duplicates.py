"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from aislemill.llm import jobs, near_duplicates
from aislemill.llm.minhash import BitMinHash, ShingleSets
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_words, frame, generate_text
from tests.support.compare import collect_sorted_rows
from tests.support.tables import rows_of


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_clusters(documents, shingle_size):
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in documents}
    clusters_by_id = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_shingles), (right_id, right_shingles) in combinations(
        shingle_sets.items(), 2
    ):
        if left_shingles and 0.8 <= len(right_shingles) / len(left_shingles) <= 1.25:
            intersection_size = len(left_shingles & right_shingles)
            if 100 * intersection_size >= 80 * (
                len(left_shingles) + len(right_shingles) - intersection_size
            ):
                merged = clusters_by_id[left_id] | clusters_by_id[right_id]
                clusters_by_id.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters_by_id.items()
    )


def test_sample_document_clusters_match_brute_force(spark, sample_tables):
    documents = [
        (row["doc_id"], row["text"]) for row in rows_of(sample_tables, "documents")
    ]
    assert collect_sorted_rows(
        jobs.near_duplicate_groups(spark, sample_tables)
    ) == brute_force_clusters(documents, 4)


def test_clusters_spanning_many_blocks_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 8)
    rng = Random(1)
    base_text = generate_text(0, 150)
    chain_words = generate_text(1, 400).split()
    variants = [
        replace_words(
            base_text, *rng.sample(range(150), rng.randint(0, 6)), mark=f"v{n}"
        )
        for n in range(90)
    ]
    paired_variants = [f"{text} end" for text in variants[::3]]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    boundary_texts = [
        generate_text(2, 104),
        generate_text(2, 84),
        generate_text(3, 104),
        generate_text(3, 83),
    ]
    texts = [
        *variants,
        *paired_variants,
        *chain,
        *boundary_texts,
        *EDGE_CASE_TEXTS * 2,
        "ONE",
        "É",
        "é",
    ]
    documents = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters_df = near_duplicates.group_near_duplicates(
        frame(spark, "documents", documents)
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(documents, 5)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 50, 80])
def test_jaccard_estimate_is_unbiased_and_bands_collide_at_expected_rate(bits, shared):
    minhash = BitMinHash(shingle_words=1, bits=bits)
    num_pairs = 400
    texts = [
        " ".join(f"{n}-{word}" for word in range(size)) or "x"
        for n in range(num_pairs)
        for size in (100, shared)
    ]
    minima = minhash.minima(ShingleSets.of(pa.array(texts), 1))
    signatures = minhash.signatures(minima)
    bands = minhash.band_keys(minima)
    estimates = minhash.estimate(signatures[::2], signatures[1::2])
    assert signatures[0].nbytes == 32 * bits
    assert estimates.mean() == pytest.approx(shared / 100, abs=0.01)
    assert np.mean(bands[::2] == bands[1::2]) == pytest.approx(
        (shared / 100) ** 5, abs=0.015
    )
    assert shared < 80 or estimates.min() >= minhash.least_estimate
