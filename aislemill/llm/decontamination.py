"""Detect benchmark contamination in training texts using spaced seeds (Ma, Tromp and Li, 2002).

A seed is a hash of the words selected by a mask, so it tolerates substitutions at the positions
the mask skips. Training and benchmark seeds are joined, and each hit is verified against its
context words. A Bloom filter of the benchmark seeds prunes most non-matching seeds before the join.
Items with too few words for a mask are matched exactly, by the hash of their full text.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislemill.llm import arrays
from aislemill.llm.batches import ColumnBatch, expand_struct, apply_text_udf
from aislemill.llm.bloom import BloomFilter
from aislemill.llm.words import ALPHANUMERIC, TokenizedTexts, window_hashes
from aislemill.operators.evaluation import with_columns_evaluated_once
from aislemill.operators.groups import join_per_group
from aislemill.storage import stage

logger = logging.getLogger(__name__)

_SEEDS_SCHEMA = (
    "seeds ARRAY<STRUCT<seed: BIGINT, position: INT, words: INT, context: ARRAY<INT>>>"
)
_ITEM_STATS_SCHEMA = "words BIGINT, units BIGINT, characters BIGINT, seed BIGINT"
_PASSAGES_SCHEMA = (
    "passages ARRAY<STRUCT<seed: BIGINT, first_word: BIGINT, last_word: BIGINT>>"
)
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"

# Matches one character of a script written without spaces between words.
_UNSPACED_SCRIPTS = r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Yi}\p{Javanese}\p{Balinese}]"

# Padding values for both ends of a text. They differ so that padding never counts as a match.
_TRAINING_FILLER, _BENCHMARK_FILLER = 0, 1


def _mask_positions(masks: Sequence[str]) -> Iterator[list[int]]:
    """Yield the hashed positions of each mask."""
    return (
        [position for position, bit in enumerate(mask) if bit == "1"] for mask in masks
    )


def _validate_masks(masks: Sequence[str], num_words: int, substitutions: int) -> None:
    alignments = [
        {start + position for position in positions}
        for positions in _mask_positions(masks)
        for start in range(num_words - positions[-1])
    ]
    for substituted in combinations(range(num_words), substitutions):
        if not any(alignment.isdisjoint(substituted) for alignment in alignments):
            raise ValueError(
                f"no mask finds an overlap of {num_words} words whose words {substituted} are substituted"
            )


@dataclass(frozen=True)
class SpacedSeeds:
    """Configuration for spaced-seed overlap detection.

    An overlap is ``window`` aligned words with at most ``substitutions`` mismatches. A shorter
    benchmark item with at least ``min_item_words`` words may have at most one mismatch.
    In ``masks``, and in ``short_masks`` for these shorter items, 1 marks a hashed word. The masks
    are validated to produce a hit for every such overlap, so the search has no false negatives.

    An item with even fewer words must match in full and have at least ``min_item_characters``
    letters and digits. In scripts without spaces, the match may occur in the middle of a clause.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 7
    masks: tuple[str, ...] = ("1111111", "1110100111", "11001110101")
    short_masks: tuple[str, ...] = ("11111", "110111", "111011")
    min_item_characters: int = 20

    def __post_init__(self) -> None:
        _validate_masks(self.masks, self.window, self.substitutions)
        _validate_masks(self.short_masks, self.min_item_words, self.short_substitutions)
        if self.min_item_characters < 1:
            raise ValueError("an item needs at least 1 character")

    @property
    def short_substitutions(self) -> int:
        """Maximum number of mismatched words in an item shorter than the window."""
        return min(self.substitutions, 1)

    @property
    def equal_words(self) -> int:
        """Minimum number of matching words in a full window."""
        return self.window - self.substitutions

    @property
    def margin(self) -> int:
        """Maximum number of words between the start of a window and its seed hit."""
        return max(
            self.window - min(map(len, self.masks)),
            self.equal_words - min(map(len, self.short_masks)),
        )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return overlapping ``doc_id`` and ``item_id`` pairs, with the document's ``first_word`` and ``last_word``.

    Words are lowercased alphanumeric runs, indexed from 0, so matching ignores case, punctuation
    and whitespace. Duplicate rows in either table produce a single result.
    """
    return _compute_overlaps(docs, benchmark, seeds).select(
        "document.doc_id", "item_id", "first_word", "last_word"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``n_items`` (the count of overlapping benchmark items) per row.

    Each row is checked against its own full text, even if its id is null or duplicated. Null and
    empty texts on either side never match, and an empty benchmark flags nothing. Items with a null
    id count as one item. Logs a warning with the number of :func:`unsearched_items`, if any.
    """
    overlap_counts = (
        _compute_overlaps(docs, benchmark, seeds).groupBy("document").count()
    )
    docs_with_counts = join_per_group(
        docs.select(_document_key()), overlap_counts, ["document"], "left"
    )
    return docs_with_counts.selectExpr(
        "document.doc_id",
        "count IS NOT NULL AS contaminated",
        "zeroifnull(count) AS n_items",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` flags, preserving all columns."""
    contaminated_keys = (
        _compute_overlaps(docs, benchmark, seeds).select("document").distinct()
    )
    keyed_docs = docs.select(_document_key(), F.struct("*").alias("row"))
    return join_per_group(
        keyed_docs, contaminated_keys, ["document"], "left_anti"
    ).select("row.*")


def unsearched_items(
    benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``item_id``, ``words`` and ``characters`` for items too short to search without false positives."""
    return (
        _with_item_stats(benchmark, seeds)
        .where("NOT searched")
        .select("item_id", "words", "characters")
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def _with_item_stats(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    items = benchmark.select(
        "item_id",
        expand_struct(apply_text_udf("text", _compute_item_stats, _ITEM_STATS_SCHEMA)),
    )
    is_searchable = (
        f"words >= {seeds.min_item_words} OR characters >= {seeds.min_item_characters}"
    )
    return items.withColumn("searched", F.expr(is_searchable))


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    items = _with_item_stats(benchmark, seeds)
    # In scripts without spaces, a copied item's first and last words merge with the surrounding text
    # and look like two substitutions.
    needs_exact_match = f"searched AND (words < {seeds.min_item_words} OR words < least(units, {seeds.equal_words + 2}))"
    num_unsearched, num_short, lengths = items.selectExpr(
        "count_if(NOT searched)",
        f"count_if(words BETWEEN {seeds.min_item_words} AND {seeds.equal_words})",
        f"collect_set(units) FILTER (WHERE {needs_exact_match})",
    ).first()
    if num_unsearched:
        logger.warning(
            "%d benchmark items are too short to be searched; unsearched_items lists them",
            num_unsearched,
        )

    spans = _find_seed_match_spans(docs, benchmark, seeds, with_short=num_short > 0)
    if lengths:
        spans = spans.unionByName(
            _find_exact_match_spans(
                docs, items.where(needs_exact_match), frozenset(lengths)
            )
        )
    return spans.groupBy("document", "item_id").agg(
        F.min("first_word").cast("long").alias("first_word"),
        F.max("last_word").cast("long").alias("last_word"),
    )


def _find_seed_match_spans(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, with_short: bool
) -> DataFrame:
    def explode_seeds(
        masks: Sequence[str],
        filler: int,
        keep: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Column:
        return F.inline(
            apply_text_udf(
                "text",
                partial(_extract_seeds, seeds, masks, filler, keep),
                _SEEDS_SCHEMA,
            )["seeds"]
        )

    masks, item_seeds = seeds.masks, benchmark.select(
        "item_id", explode_seeds(seeds.masks, _BENCHMARK_FILLER)
    )
    if with_short:
        short_seeds = benchmark.select(
            "item_id", explode_seeds(seeds.short_masks, _BENCHMARK_FILLER)
        )
        masks, item_seeds = masks + seeds.short_masks, item_seeds.union(
            short_seeds.where(f"words <= {seeds.equal_words}")
        )
    item_seeds = item_seeds.where(f"words >= {seeds.min_item_words}")
    item_seeds = stage(
        item_seeds.selectExpr(
            "item_id", "seed", "words AS item_words", "context AS item_context"
        ).distinct()
    )
    doc_seeds = docs.select(
        _document_key(),
        explode_seeds(masks, _TRAINING_FILLER, _build_seed_filter(item_seeds)),
    )
    # Both join sides come directly from a shuffle, so Spark can split partitions skewed by a widely copied passage.
    spans = _verify_hits(doc_seeds.join(item_seeds, "seed"), seeds)
    boundary_exprs = (
        f"position + {boundary} - {seeds.margin} AS {boundary}_word"
        for boundary in ("first", "last")
    )
    return spans.selectExpr("document", "item_id", *boundary_exprs)


def _find_exact_match_spans(
    docs: DataFrame, items: DataFrame, lengths: frozenset[int]
) -> DataFrame:
    item_seeds = stage(items.select("item_id", "seed").distinct())
    passages = apply_text_udf(
        "text",
        partial(_extract_passages, lengths, _build_seed_filter(item_seeds)),
        _PASSAGES_SCHEMA,
    )
    return (
        docs.select(_document_key(), F.inline(passages["passages"]))
        .join(item_seeds, "seed")
        .drop("seed")
    )


def _build_seed_filter(item_seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    bloom = item_seeds.sparkSession.sparkContext.broadcast(
        BloomFilter.of(item_seeds, "seed")
    )
    return lambda hashes: bloom.value.may_hold(hashes)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(texts), _NON_ASCII_PUNCTUATION, " ")


def _split_words_and_units(texts: pa.Array) -> tuple[TokenizedTexts, TokenizedTexts]:
    """Tokenize into words and units. Units are words, except that unspaced scripts are split per character."""
    normalized = _normalize_texts(texts)
    segmented = pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 ")
    return TokenizedTexts.split(normalized, ALPHANUMERIC), TokenizedTexts.split(
        segmented, ALPHANUMERIC
    )


def _compute_item_stats(texts: pa.Array) -> ColumnBatch:
    """Compute each text's word, unit and character counts, and a hash of all its units."""
    words, units = _split_words_and_units(texts)
    char_offsets = arrays.lengths_to_offsets(
        pc.utf8_length(words.values().cast(pa.large_string())).to_numpy()
    )
    hashes = np.zeros(len(texts), np.uint64)
    active_rows = np.arange(len(texts))
    for position in range(units.counts.max(initial=0)):
        active_rows = active_rows[units.counts[active_rows] > position]
        hashes[active_rows] = arrays.mix64(
            hashes[active_rows] + units.hashes[units.offsets[active_rows] + position]
        )
    return {
        "words": words.counts,
        "units": units.counts,
        "characters": np.diff(char_offsets[words.offsets]),
        "seed": hashes.view(np.int64),
    }


def _extract_passages(
    lengths: frozenset[int], keep: Callable[[np.ndarray], np.ndarray], texts: pa.Array
) -> ColumnBatch:
    """Extract each text's unit n-grams of the given ``lengths`` whose hash passes ``keep``, with their word spans."""
    words, units = _split_words_and_units(texts)
    hashes = np.zeros_like(units.hashes)
    candidates = []
    for length in range(1, max(lengths) + 1):
        next_hashes = units.hashes[length - 1 :]
        hashes = arrays.mix64(hashes[: len(next_hashes)] + next_hashes)
        if length in lengths:
            starts = units.window_starts(length)
            starts = starts[keep(hashes)[starts]]
            candidates.append((hashes[starts], starts, starts + length - 1))

    hashes, first_units, last_units = map(np.concatenate, zip(*candidates))
    order = np.argsort(first_units, kind="stable")
    # Words and units cover the same bytes, so a unit's cumulative byte offset identifies its word.
    word_byte_offsets, unit_byte_offsets = (
        arrays.lengths_to_offsets(tokens.ends - tokens.starts)
        for tokens in (words, units)
    )
    unit_to_word = (
        np.searchsorted(word_byte_offsets, unit_byte_offsets[:-1], "right")
        - 1
        - words.offsets[units.owners]
    )
    fields = {
        "seed": hashes[order].view(np.int64),
        "first_word": unit_to_word[first_units[order]],
        "last_word": unit_to_word[last_units[order]],
    }
    offsets = np.searchsorted(first_units[order], units.offsets)
    return {
        "passages": arrays.list_array(
            pa.record_batch(fields).to_struct_array(), offsets
        )
    }


def _extract_seeds(
    seeds: SpacedSeeds,
    masks: Sequence[str],
    filler: int,
    keep: Callable[[np.ndarray], np.ndarray] | None,
    texts: pa.Array,
) -> ColumnBatch:
    """Extract each text's seeds that pass ``keep``, with the hashes of their context words."""
    words = TokenizedTexts.split(_normalize_texts(texts), ALPHANUMERIC)
    padded_hashes, text_starts = words.spaced(seeds.window, filler)
    hashes_by_mask, starts_by_mask = [], []
    for positions in _mask_positions(masks):
        hashes = window_hashes(padded_hashes, positions)
        starts = arrays.concat_ranges(
            text_starts, np.maximum(words.counts - positions[-1], 0)
        )
        if keep:
            starts = starts[keep(hashes)[starts]]
        hashes_by_mask.append(hashes[starts])
        starts_by_mask.append(starts)

    order = np.argsort(np.concatenate(starts_by_mask), kind="stable")
    hashes = np.concatenate(hashes_by_mask)[order]
    starts = np.concatenate(starts_by_mask)[order]
    offsets = np.append(np.searchsorted(starts, text_starts), len(starts))
    text_indices = arrays.owners(offsets)
    context_offsets = np.arange(-seeds.margin, seeds.window)
    context = padded_hashes[starts[:, None] + context_offsets].astype(np.int32).ravel()
    fields = {
        "seed": hashes.view(np.int64),
        "position": (starts - text_starts[text_indices]).astype(np.int32),
        "words": words.counts[text_indices].astype(np.int32),
        "context": arrays.list_array(
            context, np.arange(len(starts) + 1) * len(context_offsets)
        ),
    }
    return {
        "seeds": arrays.list_array(pa.record_batch(fields).to_struct_array(), offsets)
    }


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the ``first`` and ``last`` index, within a hit's context, of each window with enough matching words."""
    context_indices = f"sequence(0, {seeds.margin + seeds.window - 1})"
    min_matches = (
        f"least(item_words - {seeds.short_substitutions}, {seeds.equal_words})"
    )
    with_matches = with_columns_evaluated_once(
        hits,
        equal=F.expr(f"filter({context_indices}, i -> context[i] = item_context[i])"),
    )
    candidate_spans = f"transform(equal, (first, i) -> struct(first AS first, get(equal, i + {min_matches} - 1) AS last))"
    verified_spans = f"inline(filter({candidate_spans}, stretch -> stretch.last - stretch.first < {seeds.window}))"
    return with_matches.selectExpr("document", "item_id", "position", verified_spans)
