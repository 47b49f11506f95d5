"""Suffix array construction for token streams, and detection of long substrings shared across texts."""

from __future__ import annotations

import numpy as np

from aislemill.llm import arrays


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using prefix doubling (Larsson and Sadakane, 2007).

    Each pass sorts only the suffixes that are still tied, by the rank of the suffix ``depth`` tokens later.
    """
    size = len(tokens)
    suffix_array = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    tied, keys, depth = np.arange(size), tokens, 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[tied] = suffix_array[tied][sort_order]
        is_group_start = arrays.run_start_mask(keys[sort_order])
        rank[suffixes] = 1 + np.maximum.accumulate(tied * is_group_start)
        is_singleton = is_group_start & np.append(is_group_start[1:], True)
        tied = tied[~is_singleton]
        suffixes = suffixes[~is_singleton]
        keys = rank[suffixes] << 32 | rank[np.minimum(suffixes + depth, size)]
        depth *= 2
    return suffix_array


def find_shared_substrings(
    tokens: np.ndarray, offsets: np.ndarray, length: int, min_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the substrings of ``length`` tokens that occur in at least ``min_texts`` texts.

    Returns one start position in ``tokens`` and the document frequency for each. Suffixes with a
    common prefix are adjacent in the suffix array. A longer repeat is reported as all of its
    substrings of this length.
    """
    n_texts = len(offsets) - 1
    # End each text with a unique negative sentinel so that no common prefix crosses a text boundary.
    stream = np.insert(arrays.factorize(tokens), offsets[1:], -1 - np.arange(n_texts))
    suffix_array = build_suffix_array(stream)
    text_indices = np.repeat(np.arange(n_texts), np.diff(offsets) + 1)[suffix_array]
    starts = suffix_array - text_indices
    is_long_enough = starts + length <= offsets[text_indices + 1]
    starts = starts[is_long_enough]
    text_indices = text_indices[is_long_enough]

    match_indices = np.arange(1, len(starts))
    for depth in range(length):
        matches_previous = (
            tokens[starts[match_indices] + depth]
            == tokens[starts[match_indices - 1] + depth]
        )
        match_indices = match_indices[matches_previous]
    is_interval_start = np.ones(len(starts), bool)
    is_interval_start[match_indices] = False

    interval_text_keys = np.sort(
        (np.cumsum(is_interval_start) - 1) * n_texts + text_indices
    )
    doc_freq = np.bincount(
        interval_text_keys[arrays.run_start_mask(interval_text_keys)] // n_texts
    )
    return (
        starts[is_interval_start][doc_freq >= min_texts],
        doc_freq[doc_freq >= min_texts],
    )
