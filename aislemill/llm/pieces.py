"""SentencePiece encoding and decoding of documents, for unigram and BPE models.

Texts are split into segments at boundaries that no piece spans. Each distinct segment in a batch goes
through the Viterbi search in :mod:`piece_lattice` once, and its ids are reused for every occurrence.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from aislemill.llm import arrays
from aislemill.llm.batches import (
    ColumnBatch,
    expand_struct,
    apply_text_udf,
    ship_library,
)
from aislemill.llm.piece_lattice import PieceLattice

SPACE_MARK = "▁"

# Larger than the default batch size, because larger batches have more duplicate segments.
ENCODING_BATCH_BYTES = 4 * 2**20

_PieceType = ModelProto.SentencePiece
_PAIR_SLOTS = 2**20
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """The contents of a unigram or BPE ``.model`` file, serialised to the executors."""

    content: bytes

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a unigram or BPE model, raising ``ValueError`` if it has user-defined or disabled pieces."""
        content = Path(path).read_bytes()
        model = ModelProto.FromString(content)
        if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError(f"{path} is neither a unigram nor a BPE model")
        if any(
            piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for piece in model.pieces
        ):
            raise ValueError(f"{path} has user-defined or disabled pieces")
        return cls(content)


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` for each row, without a shuffle.

    The ids cover the full text, without BOS or EOS tokens; a null or empty text has no ids.
    ``round_trip`` is true if they decode back to the original text. It is false when normalisation
    is lossy, as for a literal ``▁``. Duplicate rows and null ids are preserved, and other
    columns are ignored. Ties between unigram paths are broken in favour of the longer last piece.
    """

    def encode(texts: pa.Array) -> ColumnBatch:
        codec = _get_codec(model)
        ids = codec.encode(texts.to_pylist())
        round_trip = pc.equal(pa.array(codec.decode(ids), texts.type), texts)
        return {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids),
            "round_trip": round_trip,
        }

    schema = "token_ids ARRAY<INT>, n_tokens BIGINT, round_trip BOOLEAN"
    return docs.select(
        "doc_id",
        expand_struct(apply_text_udf("text", encode, schema, ENCODING_BATCH_BYTES)),
    )


def decode_documents(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` and return ``doc_id`` and ``text``.

    A null list decodes to an empty string. Null and out-of-vocabulary ids decode as the unknown
    piece, and each byte piece that isn't part of a valid UTF-8 sequence as U+FFFD.
    """
    ship_library(encoded_df.sparkSession)

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array(_get_codec(model).decode(ids), pa.string())

    return encoded_df.select(
        "doc_id", F.arrow_udf(decode, "string")("token_ids").alias("text")
    )


class PieceCodec:
    """Executor-side encoder and decoder. The ``sentencepiece`` processor is used only for normalisation."""

    def __init__(self, content: bytes):
        model = ModelProto.FromString(content)
        scores = {
            piece.piece: piece.score
            for piece in model.pieces
            if piece.type == _PieceType.NORMAL
        }
        self._normalise = SentencePieceProcessor(model_proto=content).normalize
        self._lattice = PieceLattice(
            scores, model.trainer_spec.model_type == TrainerSpec.BPE
        )
        char_pairs = arrays.code_points(
            "".join(left + right for piece in scores for left, right in pairwise(piece))
        )
        self._joined = np.zeros(_PAIR_SLOTS, bool)
        self._joined[_hash_char_pairs(char_pairs)[::2]] = True

        piece_to_id = {
            piece.piece: piece_id for piece_id, piece in enumerate(model.pieces)
        }
        self._ids = {piece: piece_to_id[piece] for piece in scores}
        self._unknown_id = next(
            piece_to_id[piece.piece]
            for piece in model.pieces
            if piece.type == _PieceType.UNKNOWN
        )
        self._byte_ids = [
            piece_to_id[f"<0x{byte:02X}>"]
            for byte in range(256)
            if model.trainer_spec.byte_fallback
        ]
        self._surfaces = pa.array(
            [_piece_to_bytes(piece, model) for piece in model.pieces], pa.large_binary()
        )
        add_dummy_prefix = model.normalizer_spec.add_dummy_prefix
        self._has_added_space = [
            add_dummy_prefix and piece.piece.startswith(SPACE_MARK)
            for piece in model.pieces
        ]

    def encode(self, texts: list[str]) -> pa.ListArray:
        segments, text_offsets = self._segments(
            [self._normalise(text) for text in texts]
        )
        data, offsets = arrays.to_byte_buffers(segments.dictionary)
        symbols, offsets = self._lattice.best_paths(data.view(np.uint32), offsets // 4)
        symbols = pc.dictionary_encode(symbols)
        ids_by_symbol = pa.array(
            map(self._ids_of, symbols.dictionary.to_pylist()), pa.list_(pa.int32())
        )
        ids_by_segment = _concat_lists(ids_by_symbol.take(symbols.indices), offsets)
        ids_by_text = _concat_lists(ids_by_segment.take(segments.indices), text_offsets)
        return (
            ids_by_text
            if self._byte_ids
            else self._with_unknown_runs_merged(ids_by_text)
        )

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((0 <= ids) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, token_offsets = arrays.to_byte_buffers(self._surfaces.take(ids))
        text_offsets = token_offsets[
            arrays.lengths_to_offsets(
                pc.list_value_length(token_ids).fill_null(0).to_numpy()
            )
        ]
        first_nonempty = np.searchsorted(token_offsets, text_offsets, "right") - 1
        return [
            (
                _decode_utf8(
                    data[start + self._has_added_space[ids[first]] : end].tobytes()
                )
                if start < end
                else ""
            )
            for (start, end), first in zip(
                pairwise(text_offsets.tolist()), first_nonempty
            )
        ]

    def _segments(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded UTF-32 segments and each text's offset into them.

        A hash collision only skips a split, which reduces deduplication but doesn't change the ids.
        """
        code_points = arrays.code_points("".join(texts))
        offsets = arrays.lengths_to_offsets([len(text) for text in texts])
        is_split = np.ones(len(code_points) + 1, bool)
        is_split[1:-1] = ~self._joined[_hash_char_pairs(code_points)]
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        return arrays.binary_array(
            code_points, 4 * splits
        ).dictionary_encode(), np.searchsorted(splits, offsets)

    def _ids_of(self, symbol: int) -> list[int]:
        piece = self._lattice.spelling(symbol)
        if piece in self._ids:
            return [self._ids[piece]]
        return (
            [self._byte_ids[byte] for byte in piece.encode()]
            if self._byte_ids
            else [self._unknown_id]
        )

    def _with_unknown_runs_merged(self, token_ids: pa.ListArray) -> pa.ListArray:
        ids = token_ids.values.to_numpy()
        offsets = token_ids.offsets.to_numpy()
        keep = (
            (ids != self._unknown_id)
            | arrays.run_start_mask(ids)
            | arrays.run_start_mask(arrays.owners(offsets))
        )
        return arrays.list_array(
            ids[keep], arrays.lengths_to_offsets(arrays.count_true(keep, offsets))
        )


def _hash_char_pairs(code_points: np.ndarray) -> np.ndarray:
    return (code_points[:-1] * np.uint32(1021) + code_points[1:]) & np.uint32(
        _PAIR_SLOTS - 1
    )


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return arrays.list_array(lists.values, lists.offsets.to_numpy()[offsets])


@lru_cache(maxsize=1)
def _get_codec(model: PieceModel) -> PieceCodec:
    return PieceCodec(model.content)


def _piece_to_bytes(piece: ModelProto.SentencePiece, model: ModelProto) -> bytes:
    """Return the bytes that a piece decodes to."""
    if piece.type == _PieceType.BYTE:
        return bytes.fromhex(piece.piece[3:5])
    if piece.type == _PieceType.UNKNOWN:
        return model.trainer_spec.unk_surface.encode()
    return (
        b""
        if piece.type == _PieceType.CONTROL
        else piece.piece.replace(SPACE_MARK, " ").encode()
    )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\ufffd", content.decode(errors="surrogateescape")
        )
