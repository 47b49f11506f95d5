"""Test benchmark overlap detection against a brute-force comparison of all alignments."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislemill.llm import bloom, jobs
from aislemill.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
    unsearched_items,
)
from tests.llm.corpus import replace_words, frame, generate_text
from tests.support.compare import collect_sorted_rows
from tests.support.tables import rows_of


def overlaps(text, item):
    doc_words, item_words = text.split(), item.split()
    if len(item_words) < 7:
        return len("".join(item_words)) >= 20 and any(
            doc_words[i : i + len(item_words)] == item_words
            for i in range(len(doc_words))
        )
    min_matches = min(len(item_words) - 1, 11)
    for shift in range(-len(item_words), len(doc_words)):
        match_positions = [
            i
            for i, word in enumerate(item_words)
            if 0 <= i + shift < len(doc_words) and doc_words[i + shift] == word
        ]
        if any(
            last - first < 13
            for first, last in zip(match_positions, match_positions[min_matches - 1 :])
        ):
            return True
    return False


def test_flags_exactly_the_sample_documents_with_benchmark_ngrams(spark, sample_tables):
    items = [row["text"].split() for row in rows_of(sample_tables, "benchmark")]
    ngrams = {
        tuple(words[start : start + 11])
        for words in items
        for start in range(len(words) - 10)
    }
    expected = [
        (
            row["doc_id"],
            not ngrams.isdisjoint(
                zip(*(row["text"].split()[start:] for start in range(11)))
            ),
        )
        for row in rows_of(sample_tables, "documents")
    ]
    assert collect_sorted_rows(
        jobs.benchmark_leaks(spark, sample_tables), "doc_id", "contaminated"
    ) == sorted(expected)
    assert any(flag for _, flag in expected)


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    rng = Random(0)
    items = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([13, 40, 12, 8, 7, 6])
    ]
    texts = [
        replace_words(items[0], *positions)
        for count in (2, 3)
        for positions in combinations(range(13), count)
    ]
    for seed in range(100, 300):
        words = replace_words(
            rng.choice(items), *rng.sample(range(30), rng.randint(0, 5))
        ).split()
        passage = " ".join(words[rng.choice([0, 0, 1, 15]) :][: rng.randint(6, 30)])
        texts.append(
            f"{generate_text(seed, rng.randint(0, 3))} {passage} {generate_text(-seed - 1000, rng.randint(0, 3))}"
        )
    overlaps_df = find_overlaps(
        frame(spark, "documents", enumerate(texts)),
        frame(spark, "benchmark", enumerate(items)),
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if overlaps(text, item)
    ]
    assert collect_sorted_rows(overlaps_df, "doc_id", "item_id") == expected


def test_short_items_tolerate_one_substitution_but_not_two(spark):
    items = [
        (num_words, generate_text(num_words, num_words)) for num_words in range(7, 13)
    ]
    variants = [
        (num_words, count, f"before {replace_words(item, *positions)} after")
        for num_words, item in items
        for count in range(3)
        for positions in combinations(range(num_words), count)
    ]
    docs_df = frame(spark, "documents", enumerate(text for _, _, text in variants))
    expected = [
        (doc_id, item_id)
        for doc_id, (item_id, count, _) in enumerate(variants)
        if count < 2
    ]
    assert (
        collect_sorted_rows(
            find_overlaps(docs_df, frame(spark, "benchmark", items)),
            "doc_id",
            "item_id",
        )
        == expected
    )


def test_items_with_few_words_require_full_match(spark):
    # These questions are synthetic.
    question = "Which moon circles Velmora fastest?"
    cjk_question = "小明有三个红色的苹果，他送给妹妹一个以后还剩下几个"
    cjk_clauses = "春天，夏天，秋天，冬天，早上，中午，晚上"
    texts = [
        "He asked: WHICH moon, circles Velmora fastest",
        f"quiz one 老师问{cjk_question}呢 end",
        f"在{cjk_clauses}都行",
        "which moon circles Velmora",
        "fastest",
        "sandwhich moon circles Velmora fastest",
        cjk_question[:-1],
        None,
    ]
    docs_df = frame(spark, "documents", enumerate(texts)).coalesce(1)
    benchmark_df = frame(
        spark, "benchmark", enumerate([question, cjk_question, cjk_clauses])
    )
    assert collect_sorted_rows(find_overlaps(docs_df, benchmark_df)) == [
        (0, 0, 2, 6),
        (1, 1, 2, 3),
        (2, 2, 0, 6),
    ]
    assert (
        collect_sorted_rows(drop_contaminated(docs_df, benchmark_df))
        == list(enumerate(texts))[3:]
    )


def test_reports_items_too_short_to_search(spark, caplog):
    benchmark_df = frame(
        spark, "benchmark", enumerate(["It is so.", None, "é" * 19, "é" * 20])
    )
    docs_df = frame(
        spark, "documents", enumerate(["and it is so", "", "é" * 19, "é" * 20])
    )
    assert collect_sorted_rows(
        flag_contamination(docs_df, benchmark_df), "doc_id", "contaminated"
    ) == [(n, n == 3) for n in range(4)]
    assert "3 benchmark items are too short" in caplog.text
    assert collect_sorted_rows(unsearched_items(benchmark_df)) == [
        (0, 3, 6),
        (1, 0, 0),
        (2, 1, 19),
    ]


def test_rejects_seed_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="no mask finds"):
        SpacedSeeds(masks=("1111111",))
    with pytest.raises(ValueError, match="no mask finds"):
        SpacedSeeds(short_masks=("11111",))


def test_matching_ignores_case_and_punctuation(spark):
    item = "école " + generate_text(1, 19)
    text = "Two words: “" + item.upper().replace(" ", " —\n") + "” and more."
    overlaps_df = find_overlaps(
        frame(spark, "documents", [(5, text)]), frame(spark, "benchmark", [(9, item)])
    )
    assert collect_sorted_rows(overlaps_df) == [(5, 9, 2, 21)]


def test_rows_with_duplicate_or_null_ids_are_flagged_independently(spark, any_groups):
    item = generate_text(1, 20)
    clean_text = generate_text(2, 20)
    docs_df = frame(
        spark,
        "documents",
        [*[(1, item)] * 4, (1, clean_text), (None, item), (None, clean_text)],
    )
    flags_df = flag_contamination(
        docs_df, frame(spark, "benchmark", [(1, item), (1, item), (2, item)])
    )
    assert collect_sorted_rows(flags_df) == [
        (None, False, 0),
        (None, True, 2),
        (1, False, 0),
        *[(1, True, 2)] * 4,
    ]


@pytest.mark.parametrize(("max_blocks", "false_hits"), [(2**22, 0.001), (2, 1.0)])
def test_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, max_blocks, false_hits
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    hashes_df = spark.range(20_000).withColumn("hash", F.xxhash64("id"))
    hashes = hashes_df.toArrow().sort_by("id")["hash"].to_numpy().view(np.uint64)
    hits = bloom.BloomFilter.of(hashes_df.where("id < 5000"), "hash").may_hold(hashes)
    assert hits[:5000].all() and hits[5000:].mean() <= false_hits
