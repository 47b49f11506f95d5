"""Helpers for running NumPy and Arrow code on executors in batches of bounded byte size."""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise, starmap
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislemill.storage import Location, unique_folder_path

# A batch's intermediate arrays can use up to 40x the memory of its text.
MAX_BATCH_BYTES = 2**20

ColumnBatch = Mapping[str, Any]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on all executors, including replacements for lost executors."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for file in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(file.relative_to(package_dir.parent)), file.read_bytes()
                )
        zip_location = Location(
            spark, f"{unique_folder_path(spark, package_dir.name)}.zip"
        )
        zip_location.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.uri)
    _shipped_contexts.add(spark.sparkContext)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Like ``mapInArrow``, but ``func`` yields mappings of column names to arrays or lists."""
    ship_library(df.sparkSession)
    output_schema = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, output_schema)

    return df.mapInArrow(run, schema)


def apply_text_udf(
    text: Column | str,
    func: Callable[[pa.Array], ColumnBatch],
    schema: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of :func:`sanitize_text` output, returning a struct column."""
    ship_library(SparkSession.active())
    output_schema = arrow_schema(schema)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_bytes(texts, batch_bytes):
                yield pa.RecordBatch.from_pydict(
                    func(texts[batch_slice]), output_schema
                ).to_struct_array()

    return F.arrow_udf(run, schema)(sanitize_text(text))


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns. Using a generator keeps Spark from recomputing it for a filter."""
    return F.inline(F.array(struct))


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[slice]:
    """Split ``texts`` into slices of up to ``max_bytes`` bytes. A slice may exceed the limit by one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    total_bytes = int(sizes.sum())
    num_slices = math.ceil(total_bytes / max_bytes)
    slice_ids = (
        (np.cumsum(sizes, dtype=np.int64) - sizes) * num_slices // max(total_bytes, 1)
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return starmap(slice, pairwise([*starts, len(sizes)]))
