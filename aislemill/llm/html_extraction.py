"""Main-text extraction that learns each host's boilerplate from a suffix array of its pages.

Pages are parsed into token streams and shuffled once, into single-host shards of bounded size.
Each task handles about one shard's worth of substrings, so a large host never has to fit in one
task, and the results do not depend on the number of shards. The shards are read in three passes:

1. Short fingerprints of all long substrings identify those that may also occur in another shard,
   with no false negatives (the distributed Bloom filter of Sanders, Schlag and Müller, 2013).
2. Each shard counts the pages containing each candidate. The exact totals are sent back only to
   the shards that contain it.
3. A suffix array over each shard's concatenated streams counts the remaining substrings. Blocks
   covered by repeated substrings are boilerplate, and the unique runs form the article.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislemill.llm import arrays
from aislemill.llm.batches import (
    ColumnBatch,
    slice_by_bytes,
    map_batches,
    sanitize_text,
)
from aislemill.llm.html_blocks import Block, Element, Page, parse_page
from aislemill.llm.main_text import main_text
from aislemill.llm.suffix_array import find_shared_substrings
from aislemill.llm.urls import url_host
from aislemill.llm.words import TokenizedTexts, window_hashes
from aislemill.operators.groups import join_per_group

_PARSED_SCHEMA = """
    host BIGINT, shard BIGINT, shards BIGINT, host_pages BIGINT, identity BIGINT, page_id BIGINT, url STRING,
    page BINARY"""
_FINGERPRINTS_SCHEMA = "host BIGINT, shard BIGINT, bucket BIGINT, fingerprints BINARY"
_COUNTS_SCHEMA = "host BIGINT, shard BIGINT, bucket BIGINT, substrings ARRAY<BIGINT>, pages ARRAY<BIGINT>"
_EXTRACTED_SCHEMA = "page_id BIGINT, url STRING, text STRING, repeated_blocks BIGINT"


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for detecting text that is repeated across a host's pages.

    A substring is ``length`` tokens long, where a token is a word or the start of a block. It is
    repeated if it occurs in two distinct pages, regardless of host size, and site-wide if it meets
    both ``site_wide_pages`` and ``site_wide_share``. To keep rarely repeated text, also require a
    ``repeated_share`` of the host's pages. A block is repeated or site-wide if such substrings cover
    at least ``block_share`` of its tokens. A task processes about ``shard_bytes`` of HTML at a time.
    """

    length: int = 8
    repeated_share: float = 0.0
    site_wide_share: float = 0.8
    site_wide_pages: int = 5
    block_share: float = 0.7
    shard_bytes: int = 4 * 2**20

    def repeated_from(self, num_pages: int) -> int:
        return max(2, math.ceil(self.repeated_share * num_pages))

    def site_wide_from(self, num_pages: int) -> int:
        return max(self.site_wide_pages, math.ceil(self.site_wide_share * num_pages))

    @property
    def bucket_width(self) -> int:
        """Size of a bucket's fingerprint range, large enough to keep collisions rare for one shard's substrings."""
        return 8 * self.shard_bytes


def extract_main_text(
    pages: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and ``repeated_blocks`` for every row.

    The text has one block per line and is empty if ``html`` is null or contains no article.
    ``repeated_blocks`` counts the page's blocks that are repeated across its host. For single-page
    hosts, extraction relies on markup alone. Pages without a URL are grouped as one host. Duplicate
    rows each get a result but count as one page. Null ids are kept, and other columns are ignored.
    """
    shards = _parse_and_shard_pages(pages, config).groupBy("host", "shard")

    def fingerprint(shard: pa.Table) -> pa.Table:
        return _fingerprint_shard(shard, config)

    def count(shard: pa.Table, shared_fingerprints: pa.Table) -> pa.Table:
        return _count_shared_substrings(shard, shared_fingerprints, config)

    def extract(shard: pa.Table, host_counts: pa.Table) -> pa.Table:
        return _extract_shard_text(shard, host_counts, config)

    fingerprints = shards.applyInArrow(fingerprint, _FINGERPRINTS_SCHEMA)
    shared_fingerprints = fingerprints.groupBy("host", "bucket").applyInArrow(
        _find_shared_fingerprints, _FINGERPRINTS_SCHEMA
    )
    shard_counts = shards.cogroup(
        shared_fingerprints.groupBy("host", "shard")
    ).applyInArrow(count, _COUNTS_SCHEMA)
    host_counts = shard_counts.groupBy("host", "bucket").applyInArrow(
        _sum_counts, _COUNTS_SCHEMA
    )
    return shards.cogroup(host_counts.groupBy("host", "shard")).applyInArrow(
        extract, _EXTRACTED_SCHEMA
    )


def _parse_and_shard_pages(pages: DataFrame, config: BoilerplateConfig) -> DataFrame:
    keyed_pages = pages.select(
        F.xxhash64(url_host("url")).alias("host"),
        F.xxhash64("page_id", "url", "html").alias("identity"),
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        sanitize_text("html").alias("html"),
    )
    # Add a fixed per-page overhead, since even empty pages use memory.
    num_shards = F.ceil(F.sum(F.octet_length("html") + 256) / config.shard_bytes)
    host_stats = keyed_pages.groupBy("host").agg(
        num_shards.alias("shards"), F.count_distinct("identity").alias("host_pages")
    )
    return map_batches(
        join_per_group(keyed_pages, host_stats, ["host"]),
        _parse_batches,
        _PARSED_SCHEMA,
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Parse pages and assign shards. Duplicate rows are distributed round-robin and get a null ``identity``."""
    seen_counts: Counter[int] = Counter()
    compressor = zstandard.ZstdCompressor(level=1)
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["html"])
    ):
        identities, shard_ids = [], []
        for identity, num_shards in zip(
            rows["identity"].to_pylist(), rows["shards"].to_pylist()
        ):
            identities.append(None if seen_counts[identity] else identity)
            shard_ids.append((identity + seen_counts[identity]) % num_shards)
            seen_counts[identity] += 1
        compressed = [
            compressor.compress(_serialize_page(parse_page(html)))
            for html in rows["html"].to_pylist()
        ]
        yield {
            **dict(zip(rows.column_names, rows.columns)),
            "identity": identities,
            "shard": shard_ids,
            "page": compressed,
        }


def _serialize_page(page: Page) -> bytes:
    """Serialize the page structure as a JSON line, followed by the token stream: one tag-prefixed line per block."""
    structure = json.dumps(
        [page.elements, [block[:-1] for block in page.blocks]], separators=(",", ":")
    )
    stream = (
        f"<{page.elements[block.element].tag}> {block.text}" for block in page.blocks
    )
    return "\n".join([structure, *stream]).encode()


def _deserialize_page(structure: bytes, stream: bytes) -> Page:
    elements, blocks = json.loads(structure)
    texts = (line.partition(" ")[2] for line in stream.decode().split("\n"))
    return Page(
        list(map(Element._make, elements)),
        [Block(*block, text) for block, text in zip(blocks, texts)],
    )


def _open(compressed: pa.ChunkedArray) -> tuple[list[bytes], list[bytes]]:
    """Decompress serialized pages and return their structures and token streams."""
    decompressor = zstandard.ZstdDecompressor()
    parts = [
        decompressor.decompress(page).partition(b"\n")
        for page in compressed.to_pylist()
    ]
    return [part[0] for part in parts], [part[2] for part in parts]


def _distinct_page_mask(shard: pa.Table) -> np.ndarray:
    """Return a boolean mask that deduplicates rows, selecting one row per distinct page across all shards."""
    non_null_indices = np.flatnonzero(pc.is_valid(shard["identity"]).to_numpy())
    mask = np.zeros(len(shard), bool)
    mask[non_null_indices] = arrays.first_occurrence_mask(
        shard["identity"].drop_null().to_numpy()
    )
    return mask


def _tokenize_streams(streams: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts.split(pa.array(streams, pa.large_binary()))


def _hash_substrings(
    tokens: TokenizedTexts, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every substring of ``length`` tokens."""
    starts = tokens.window_starts(length)
    return starts, window_hashes(tokens.hashes, range(length))[starts].view(np.int64)


def _compute_fingerprints(
    substrings: np.ndarray, shard: pa.Table, config: BoilerplateConfig
) -> np.ndarray:
    """Reduce substring hashes to fingerprints. A host has as many buckets (fingerprint ranges) as shards."""
    return substrings % (shard["shards"][0].as_py() * config.bucket_width)


def _compress_fingerprints(ascending: np.ndarray) -> bytes:
    """Delta-encode and compress sorted fingerprints, grouping bytes by significance for better compression."""
    deltas = np.diff(ascending, prepend=0).astype("<i8")
    return zstandard.compress(deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_fingerprints(compressed: pa.ChunkedArray) -> list[np.ndarray]:
    byte_planes = (
        np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(8, -1)
        for blob in compressed.to_pylist()
    )
    return [
        np.cumsum(np.frombuffer(planes.T.tobytes(), "<i8")) for planes in byte_planes
    ]


def _build_bucket_table(
    shard: pa.Table, buckets: np.ndarray, **columns: pa.Array
) -> pa.Table:
    keys = {name: pa.repeat(shard[name][0], len(buckets)) for name in ("host", "shard")}
    return pa.table({**keys, "bucket": buckets, **columns})


def _fingerprint_shard(shard: pa.Table, config: BoilerplateConfig) -> pa.Table:
    """Fingerprint the shard's substrings, grouped by bucket. Skips single-shard hosts, which need no comparison."""
    _, streams = _open(
        shard["page"] if shard["shards"][0].as_py() > 1 else shard["page"][:0]
    )
    _, substrings = _hash_substrings(_tokenize_streams(streams), config.length)
    fingerprints = np.sort(_compute_fingerprints(substrings, shard, config))
    fingerprints = fingerprints[arrays.run_start_mask(fingerprints)]
    buckets, bucket_starts = np.unique(
        fingerprints // config.bucket_width, return_index=True
    )
    compressed = pa.array(
        map(_compress_fingerprints, np.split(fingerprints, bucket_starts)[1:]),
        pa.binary(),
    )
    return _build_bucket_table(shard, buckets, fingerprints=compressed)


def _find_shared_fingerprints(bucket: pa.Table) -> pa.Table:
    """Return each shard's fingerprints that also occur in another shard."""
    fingerprints_by_shard = _decompress_fingerprints(bucket["fingerprints"])
    codes = arrays.factorize(np.concatenate(fingerprints_by_shard))
    shared_masks = np.split(
        np.bincount(codes)[codes] > 1, np.cumsum(list(map(len, fingerprints_by_shard)))
    )
    compressed = [
        _compress_fingerprints(fingerprints[mask]) if mask.any() else None
        for fingerprints, mask in zip(fingerprints_by_shard, shared_masks)
    ]
    return (
        bucket.drop_columns("fingerprints")
        .append_column("fingerprints", pa.array(compressed, pa.binary()))
        .drop_null()
    )


def _count_shared_substrings(
    shard: pa.Table, shared_fingerprints: pa.Table, config: BoilerplateConfig
) -> pa.Table:
    """Count the shard's distinct pages containing each substring with a shared fingerprint.

    The count is 0 for a substring that occurs only in duplicate rows.
    """
    _, streams = _open(shard["page"] if len(shared_fingerprints) else shard["page"][:0])
    tokens = _tokenize_streams(streams)
    starts, substrings = _hash_substrings(tokens, config.length)
    candidates = pa.chunked_array(
        _decompress_fingerprints(shared_fingerprints["fingerprints"]), pa.int64()
    )
    is_candidate = pc.is_in(
        _compute_fingerprints(substrings, shard, config), candidates
    ).to_numpy(zero_copy_only=False)
    substrings, codes = np.unique(substrings[is_candidate], return_inverse=True)
    page_indices = tokens.owners[starts[is_candidate]]
    is_first_in_page = (
        arrays.first_occurrence_mask(page_indices << 32 | codes)
        & _distinct_page_mask(shard)[page_indices]
    )
    page_counts = np.bincount(codes[is_first_in_page], minlength=len(substrings))

    buckets = _compute_fingerprints(substrings, shard, config) // config.bucket_width
    order = np.argsort(buckets)
    buckets, sizes = np.unique(buckets, return_counts=True)
    substrings, page_counts = (
        arrays.list_array(values[order], arrays.lengths_to_offsets(sizes))
        for values in (substrings, page_counts)
    )
    return _build_bucket_table(shard, buckets, substrings=substrings, pages=page_counts)


def _flatten_counts(counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        pc.list_flatten(counts["substrings"]).to_numpy(),
        pc.list_flatten(counts["pages"]).to_numpy(),
    )


def _sum_counts(bucket: pa.Table) -> pa.Table:
    """Sum page counts across shards, returning for each shard the totals that exceed both 1 and its local count."""
    substrings, page_counts = _flatten_counts(bucket)
    codes = arrays.factorize(substrings)
    totals = np.bincount(codes, page_counts).astype(np.int64)[codes]
    exceeds_local = totals > np.maximum(page_counts, 1)
    sizes = arrays.count_true(
        exceeds_local,
        arrays.lengths_to_offsets(pc.list_value_length(bucket["pages"]).to_numpy()),
    )
    substrings, totals = (
        arrays.list_array(values[exceeds_local], arrays.lengths_to_offsets(sizes))
        for values in (substrings, totals)
    )
    keys = bucket.select(["host", "shard", "bucket"])
    return (
        keys.append_column("substrings", substrings)
        .append_column("pages", totals)
        .filter(sizes > 0)
    )


def _page_counts_per_token(
    tokens: TokenizedTexts,
    distinct_mask: np.ndarray,
    host_counts: pa.Table,
    length: int,
) -> np.ndarray:
    """Count the host's pages containing the substring that starts at each token, or 0 if fewer than two do."""
    hashes = tokens.hashes[distinct_mask[tokens.owners]]
    local_starts, local_counts = find_shared_substrings(
        hashes, arrays.lengths_to_offsets(tokens.counts[distinct_mask]), length, 2
    )
    local_substrings = window_hashes(hashes, range(length))[local_starts].view(np.int64)
    shared_substrings, shared_counts = _flatten_counts(host_counts)
    starts, substrings = _hash_substrings(tokens, length)
    # index_in returns the first match, so host totals go first to take precedence over local counts.
    match_indices = (
        pc.index_in(
            substrings, pa.array(np.concatenate([shared_substrings, local_substrings]))
        )
        .fill_null(-1)
        .to_numpy()
    )
    page_counts = np.zeros(len(tokens.starts), np.int64)
    page_counts[starts] = np.concatenate([shared_counts, local_counts, [0]])[
        match_indices
    ]
    return page_counts


def _extract_shard_text(
    shard: pa.Table, host_counts: pa.Table, config: BoilerplateConfig
) -> pa.Table:
    structures, streams = _open(shard["page"])
    pages = list(map(_deserialize_page, structures, streams))
    page_counts = _page_counts_per_token(
        _tokenize_streams(streams),
        _distinct_page_mask(shard),
        host_counts,
        config.length,
    )

    num_host_pages = pc.max(shard["host_pages"]).as_py() or 0
    block_lengths = np.array(
        [block.text.count(" ") + 2 for page in pages for block in page.blocks], np.int64
    )
    repetition_levels = np.zeros(len(block_lengths), np.int64)
    for min_pages in (
        config.repeated_from(num_host_pages),
        config.site_wide_from(num_host_pages),
    ):
        is_covered = arrays.dilate_mask(page_counts >= min_pages, config.length)
        repetition_levels += (
            arrays.count_true(is_covered, arrays.lengths_to_offsets(block_lengths))
            >= config.block_share * block_lengths
        )

    levels_iter = iter(repetition_levels.tolist())
    levels_by_page = [list(islice(levels_iter, len(page.blocks))) for page in pages]
    texts = pa.array(map(main_text, pages, levels_by_page), pa.string())
    repeated_blocks = pa.array(
        [np.count_nonzero(levels) for levels in levels_by_page], pa.int64()
    )
    return pa.table(
        {
            "page_id": shard["page_id"],
            "url": shard["url"],
            "text": texts,
            "repeated_blocks": repeated_blocks,
        }
    )
