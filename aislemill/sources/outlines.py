"""Count the records on valid pages without materializing them.

Arrow's JSON reader validates the whole document but keeps only declared fields, at a fraction of the cost of
parsing a variant. This fast path never rejects a page: anything it can't validate falls back to Spark's parser.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import json as arrow_json
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from aislemill.feeds import Feed

# Pickle this module by value so the executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_OUTLINE_SCHEMA = "total BIGINT, records INT, products INT"

# Key for the object that wraps a body and for the row index that must follow it. Random, to avoid clashing with feed data.
_SENTINEL_FIELD = "seal_8c2f5a17e6d94b03"

# Arrow accepts input that Spark rejects: keys longer than this, NaN, infinities and numbers of over 1,000 digits.
_MAX_KEY_LENGTH = 50_000
_UNSAFE_NUMBER_PATTERN = r"(?:NaN|Inf|Infinity)[\s,\]}.eE]|[0-9]{333}"

# One malformed body fails the whole read, so keep batches small.
_BODIES_PER_READ = 64


def page_outline(body: Column, feed: Feed) -> Column:
    """Return a struct of the body's reported ``total`` and its ``records`` and ``products`` counts.

    The result is null unless the body is valid JSON with an integer total and well-formed record arrays.
    Some valid bodies, such as very long ones, also produce null.
    """
    records_type = pa.list_(pa.struct({"_type": pa.binary()}))
    items_type = (
        pa.list_(pa.struct({feed.bundle_key: records_type}))
        if feed.bundle_key
        else records_type
    )
    page_type = _build_nested_struct(
        {
            feed.total_path: pa.int64(),
            feed.items_path: items_type,
            _SENTINEL_FIELD: pa.int64(),
        }
    )
    parse_args = (
        pa.schema({_SENTINEL_FIELD: pa.list_(page_type)}),
        feed.total_path,
        feed.items_path,
        feed.bundle_key,
        feed.product_type,
    )

    def parse_batch(bodies: pa.Array) -> pa.Array:
        return _parse_outlines(bodies.cast(pa.large_binary()), *parse_args)

    return F.arrow_udf(parse_batch, _OUTLINE_SCHEMA)(body)


def _build_nested_struct(types_by_path: dict[str, pa.DataType]) -> pa.DataType:
    """Build a nested struct type from a mapping of dotted paths to data types."""
    fields = defaultdict(dict)
    for path, data_type in types_by_path.items():
        key, _, subpath = path.partition(".")
        fields[key][subpath] = data_type
    return pa.struct(
        {
            key: children[""] if "" in children else _build_nested_struct(children)
            for key, children in fields.items()
        }
    )


def _parse_outlines(
    bodies: pa.Array,
    schema: pa.Schema,
    total_path: str,
    items_path: str,
    bundle_key: str | None,
    product_type: str | None,
) -> pa.Array:
    documents = list(_sealed(bodies, bundle_key))
    offsets = range(0, len(documents), _BODIES_PER_READ)
    tables = [
        table
        for offset in offsets
        for table in _parse_valid_json(
            documents[offset : offset + _BODIES_PER_READ], schema
        )
    ]
    pairs = pa.concat_tables([schema.empty_table(), *tables])[
        _SENTINEL_FIELD
    ].combine_chunks()
    pairs = pairs.filter(pc.equal(pc.list_value_length(pairs), 2)).flatten()
    pair_indices = pc.index_in(
        pa.array(np.arange(len(bodies))),
        pc.struct_field(pairs[1::2], [_SENTINEL_FIELD]),
    )
    pages = pairs.take(pc.multiply(pair_indices, 2))

    total, items = (
        pc.struct_field(pages, path.split(".")) for path in (total_path, items_path)
    )
    null_mask, page_indices = np.array(
        pc.or_(total.is_null(), items.is_null())
    ), np.arange(len(bodies))
    for field_path in [[bundle_key], []] if bundle_key else [[]]:
        page_indices = np.repeat(page_indices, pc.list_value_length(items).fill_null(0))
        items = pc.struct_field(items.flatten(), field_path)
        null_mask[page_indices[np.array(items.is_null())]] = True
    product_page_indices = page_indices
    if product_type is not None:
        product_page_indices = page_indices[
            np.array(
                pc.equal(
                    pc.struct_field(items, ["_type"]), product_type.encode()
                ).fill_null(False)
            )
        ]
    counts = [
        pa.array(np.bincount(indices, minlength=len(bodies)), pa.int32())
        for indices in (page_indices, product_page_indices)
    ]
    return pa.StructArray.from_arrays(
        [total, *counts], ["total", "records", "products"], mask=pa.array(null_mask)
    )


def _sealed(bodies: pa.Array, bundle_key: str | None) -> Iterator[bytes]:
    """Wrap each eligible body in an array with its row index, which is second only if the body is one JSON value."""
    unsafe_mask = pc.match_substring_regex(bodies, _UNSAFE_NUMBER_PATTERN)
    sentinel = _SENTINEL_FIELD.encode()
    key_prefix = f'"{bundle_key}":'.encode()
    for row_index, (body, is_unsafe) in enumerate(
        zip(bodies.to_pylist(), unsafe_mask.to_pylist())
    ):
        if (
            body
            and not is_unsafe
            and len(body) <= _MAX_KEY_LENGTH
            and body.rstrip().endswith(b"}")
        ):
            # A null array is as valid as an empty one, but Arrow can't distinguish it from a missing field.
            normalized_body = (
                body.replace(key_prefix + b"null", key_prefix + b"[]")
                if bundle_key
                else body
            )
            yield b'{"%b":[%b,{"%b":%d}]}\n' % (
                sentinel,
                normalized_body,
                sentinel,
                row_index,
            )


def _parse_valid_json(documents: list[bytes], schema: pa.Schema) -> list[pa.Table]:
    """Parse the documents that are valid JSON and match the schema, bisecting to isolate and drop the rest."""
    content = b"".join(documents)
    read_options = arrow_json.ReadOptions(
        use_threads=False, block_size=len(content) + 1
    )
    parse_options = arrow_json.ParseOptions(
        explicit_schema=schema, unexpected_field_behavior="ignore"
    )
    try:
        return [
            arrow_json.read_json(pa.BufferReader(content), read_options, parse_options)
        ]
    except pa.ArrowInvalid:
        mid = len(documents) // 2
        return (
            _parse_valid_json(documents[:mid], schema)
            + _parse_valid_json(documents[mid:], schema)
            if mid
            else []
        )
