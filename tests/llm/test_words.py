"""Test the vectorised text helpers against plain Python equivalents."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from aislemill.llm.batches import slice_by_bytes
from aislemill.llm.words import TokenizedTexts

TEXTS = st.lists(st.text("ab\x00é \n", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_tokens_match_python_split_and_hash_uniquely(texts):
    tokens = TokenizedTexts.split(pa.array(["skipped", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    values = tokens.values().to_pylist()
    assert (values, tokens.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    assert (
        len(set(values))
        == len(set(tokens.hashes))
        == len(set(zip(values, tokens.hashes)))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 60))
def test_batches_cover_all_texts_within_byte_limit(texts, max_bytes):
    batches = [
        texts[batch_slice]
        for batch_slice in slice_by_bytes(pa.array(texts, pa.string()), max_bytes)
    ]
    assert sum(batches, []) == texts
    assert all(len("".join(batch[:-1]).encode()) <= max_bytes for batch in batches)
