"""Test token IDs and counts against the reference tokenizer libraries run on unsplit texts."""

from __future__ import annotations

import json
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from aislemill.llm import arrays, jobs
from aislemill.llm.jobs import COUNTING_VOCABULARY, PIECE_MODEL, resolve_tokenizer_path
from aislemill.llm.pieces import PieceCodec, PieceModel, decode_documents
from aislemill.llm.token_counts import (
    TokenCounter,
    Vocabulary,
    count_tokens,
    find_safe_split_points,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, frame, generate_text
from tests.support.compare import collect_sorted_rows
from tests.support.tables import rows_of

FRAGMENTS = [
    *"the ing er a 's 1 . é e\u0301 Σ 東 🌶 ▁ <s> <|endoftext|>".split(),
    *"  \n\r\t\u00a0",
    "  ",
]
MIXED_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(resolve_tokenizer_path(PIECE_MODEL)))


@pytest.fixture(scope="module")
def codec(library):
    return PieceCodec(library.serialized_model_proto())


def make_reference_counter(path):
    if path.suffix == ".model":
        processor = SentencePieceProcessor(model_file=str(path))
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def test_token_ids_match_sentencepiece_and_round_trip(spark, sample_tables, library):
    texts = {row["doc_id"]: row["text"] for row in rows_of(sample_tables, "documents")}
    encoded = jobs.piece_ids(spark, sample_tables).toArrow()
    for row in encoded.to_pylist():
        ids = library.encode(texts[row["doc_id"]])
        assert (row["token_ids"], row["n_tokens"], row["round_trip"]) == (
            ids,
            len(ids),
            True,
        )
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL))
    assert (
        dict(decode_documents(spark.createDataFrame(encoded), model).collect()) == texts
    )


@settings(deadline=None)
@given(MIXED_TEXTS | st.just([text or "" for text in EDGE_CASE_TEXTS]))
def test_encode_matches_sentencepiece(codec, library, texts):
    assert codec.encode(texts).to_pylist() == library.encode(texts)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(3, 300) | st.integers(3, 31_999), max_size=12),
        min_size=1,
        max_size=5,
    )
)
def test_decode_matches_sentencepiece(codec, library, id_lists):
    with_bos_eos = [[1, *ids, 2] for ids in id_lists]
    assert codec.decode(pa.array(with_bos_eos, pa.list_(pa.int32()))) == library.decode(
        with_bos_eos
    )


def test_encode_matches_sentencepiece_on_very_long_words(codec, library):
    texts = [
        "a" * 100_000,
        "short " + "".join(Random(0).choices("acgt", k=50_000)) + " 🌶" + " " * 1000,
    ]
    assert codec.encode(texts).to_pylist() == library.encode(texts)


def test_null_and_out_of_range_ids_decode_as_unknown(codec):
    assert codec.decode(
        pa.array([None, [None, -1, 10**6]], pa.list_(pa.int32()))
    ) == ["", " ⁇ " * 3]


@pytest.mark.parametrize("model_type", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
def test_custom_model_without_byte_fallback_matches_sentencepiece(model_type):
    rng, model = Random(model_type), ModelProto()
    model.trainer_spec.model_type = model_type
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in sorted(
        {
            *"▁abc",
            *("".join(rng.choices("▁abcd", k=rng.randint(2, 4))) for _ in range(60)),
        }
    ):
        model.pieces.add(piece=piece, score=-rng.randint(1, 64) / 8)
    serialized_model = model.SerializeToString()
    texts = [
        "".join(rng.choices("aabbcc de", k=rng.randint(0, 40))) for _ in range(300)
    ]
    texts += ["".join(rng.choices("abcd", k=3000))]
    assert PieceCodec(serialized_model).encode(
        texts
    ).to_pylist() == SentencePieceProcessor(model_proto=serialized_model).encode(texts)


def test_token_counts_match_reference_tokenizer(spark, sample_tables):
    reference_counter = make_reference_counter(
        resolve_tokenizer_path(COUNTING_VOCABULARY)
    )
    counts = [
        (row["doc_id"], row["text"], reference_counter(row["text"]))
        for row in rows_of(sample_tables, "documents")
    ]
    expected = [
        (doc_id, len(text.encode()), num_tokens, num_tokens > 2048)
        for doc_id, text, num_tokens in counts
    ]
    assert collect_sorted_rows(jobs.token_counts(spark, sample_tables)) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "name", [COUNTING_VOCABULARY, "byte_bpe_50k.json", PIECE_MODEL]
)
def test_splitting_preserves_token_counts(name):
    counter = TokenCounter(Vocabulary.load(resolve_tokenizer_path(name)))
    reference_counter = make_reference_counter(resolve_tokenizer_path(name))
    assert counter.separators == (b" " if name == PIECE_MODEL else b" \t\n\r")

    @settings(deadline=None, max_examples=300)
    @given(MIXED_TEXTS | st.just([text or "" for text in EDGE_CASE_TEXTS]))
    def assert_counts_match(texts):
        assert counter.count(pa.array(texts)).tolist() == list(
            map(reference_counter, texts)
        )

    assert_counts_match()


def test_splitting_is_disabled_when_it_would_change_counts():
    tokenizer_config = json.loads(
        resolve_tokenizer_path("byte_bpe_50k.json").read_bytes()
    )
    tokenizer_config["normalizer"] = {"type": "Prepend", "prepend": "?"}
    counter = TokenCounter(Vocabulary(json.dumps(tokenizer_config).encode(), ".json"))
    assert (
        counter.separators,
        counter.count(pa.array(["one two three"])).tolist(),
    ) == (b"", [4])


def test_text_without_spaces_is_split_at_line_breaks():
    path = resolve_tokenizer_path(COUNTING_VOCABULARY)
    texts = pa.array(["東京タワー。\r\n" * 500])
    counter = TokenCounter(Vocabulary.load(path))
    assert (
        len(find_safe_split_points(*arrays.to_byte_buffers(texts), counter.separators))
        == 500
    )
    assert counter.count(texts).tolist() == [
        make_reference_counter(path)(texts[0].as_py())
    ]


def test_token_counts_are_independent_of_batch_size(spark):
    path = resolve_tokenizer_path(COUNTING_VOCABULARY)
    texts = [generate_text(seed, 3**seed) for seed in range(9)]
    counts_df = count_tokens(
        frame(spark, "documents", enumerate(texts)).coalesce(1),
        Vocabulary.load(path),
        100,
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == list(
        enumerate(map(make_reference_counter(path), texts))
    )
