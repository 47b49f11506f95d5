"""Write pages to ``.warc.gz`` archives and read them back. Each file is handled by a single task.

Tasks write uniquely named files, which only become visible once Spark commits the task's manifest
rows. Files left by failed or duplicate task attempts are therefore never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from string import punctuation
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislemill.llm.batches import (
    MAX_BATCH_BYTES,
    ColumnBatch,
    slice_by_bytes,
    map_batches,
)
from aislemill.llm.warc_records import (
    WarcRecord,
    header,
    pack_record,
    read_records,
    sha1_base32,
    split_header,
)
from aislemill.operators.evaluation import with_columns_evaluated_once
from aislemill.operators.groups import join_per_group
from aislemill.storage import Location, stage

ARCHIVE_BYTES = 2**30

# Placeholders for a missing capture time or URL, since WARC requires both.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
UNKNOWN_URL = "urn:unknown"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURE_SCHEMA = """
    page_id BIGINT, url STRING, date STRING, record_type STRING, refers_to BIGINT, payload_bytes BIGINT,
    payload_digest STRING, archive STRING, offset BIGINT, length BIGINT"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row and return the manifest: ``archive``, ``records``, ``bytes``.

    The payload is the full ``html`` encoded as UTF-8, or empty if null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the row with the highest ``page_id`` is written as
    a response and the others as revisits of it. Rows that tie for that id are all responses, and
    null ids sort lowest. Empty input produces no files. Other columns are ignored.

    Args:
        output_dir: A directory on a file system shared by all executors and supported by PyArrow.
        captured_at: Each page's capture time, as a timezone-naive UTC timestamp.
        archive_bytes: The file size at which a task rolls over to a new file.
    """
    timestamp = F.lit(None) if captured_at is None else captured_at
    date = F.concat(
        F.translate(
            F.substring(timestamp.cast("timestamp_ntz").cast("string"), 1, 19), " ", "T"
        ),
        F.lit("Z"),
    )
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        F.coalesce(date, F.lit(UNKNOWN_DATE)).alias("date"),
    )
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    df = pages.select(capture.alias("capture"), payload.alias("payload"))
    df = with_columns_evaluated_once(df, digest=F.unhex(F.sha2("payload", 256)))
    by_digest = df.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max("capture").alias("original"), F.count("*").alias("copies")
    )
    df = join_per_group(
        df, originals.where("copies > 1").drop("copies"), ["digest"], "left"
    )

    target = Location(pages.sparkSession, output_dir)
    target.make_folder()
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["payload"])
        )
        gzip_members = (
            _build_page_record(**row) for chunk in chunks for row in chunk.to_pylist()
        )
        for first in gzip_members:
            yield _write_archive(uri, chain([first], gzip_members), archive_bytes)

    return stage(
        map_batches(
            df.drop("digest"),
            write_partition,
            "archive STRING, records BIGINT, bytes BIGINT",
        )
    )


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read one row per response or revisit record from the files in the ``archive`` column.

    The size and digest describe the full payload. For responses they are computed from the bytes
    read, and a mismatch with the stored digest raises an error. The ``payload`` of a revisit is
    null. Whitespace, control and non-ASCII characters in a ``url`` are returned percent-encoded.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for archive in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            fs, path = _resolve_filesystem(archive)
            with fs.open_input_stream(path, compression=None) as stream:
                for records in _batch_captures_by_bytes(read_records(stream)):
                    rows = [_capture(record, archive) for record in records]
                    yield {name: [row[name] for row in rows] for name in rows[0]}

    archives = manifest.select("archive").repartition(max(manifest.count(), 1))
    return map_batches(
        archives,
        read_partition,
        f"{_CAPTURE_SCHEMA}, payload BINARY" if with_payload else _CAPTURE_SCHEMA,
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for an unescaped Hadoop-style URI."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _write_archive(
    output_dir: str, gzip_members: Iterable[bytes], archive_bytes: int
) -> ColumnBatch:
    """Write ``gzip_members`` to one file until it reaches ``archive_bytes``, and return its manifest row."""
    archive_id = uuid.uuid4()
    filename = f"pages-{archive_id.hex}.warc.gz"
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{archive_id.urn}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    fs, path = _resolve_filesystem(f"{output_dir}/{filename}")
    with fs.open_output_stream(
        path, compression=None, buffer_size=MAX_BATCH_BYTES
    ) as stream:
        record_count, bytes_written = 0, stream.write(
            pack_record(warcinfo_fields, b"software: aislemill\r\n")
        )
        for member in gzip_members:
            record_count, bytes_written = (
                record_count + 1,
                bytes_written + stream.write(member),
            )
            if bytes_written >= archive_bytes:
                break
    return {
        "archive": [f"{output_dir}/{filename}"],
        "records": [record_count],
        "bytes": [bytes_written],
    }


def _build_page_record(
    capture: dict[str, Any], payload: bytes, original: dict[str, Any] | None
) -> bytes:
    digest = sha1_base32(payload)
    is_revisit = original is not None and original["page_id"] != capture["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _target_uri(capture),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not is_revisit:
        return pack_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, digest),
        "WARC-Refers-To-Date": original["date"],
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return pack_record(fields | revisit_fields, http_header)


def _target_uri(capture: dict[str, Any]) -> str:
    return quote(capture["url"] or UNKNOWN_URL, safe=punctuation)


def _record_id(capture: dict[str, Any], digest: str) -> str:
    """Return a deterministic record id, so a revisit can reference a response written by another task."""
    name = f"{_target_uri(capture)} {capture['date']} {capture['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _batch_captures_by_bytes(
    records: Iterable[WarcRecord],
) -> Iterator[list[WarcRecord]]:
    batch, batch_bytes = [], 0
    for record in records:
        if record.fields.get("warc-type") in ("response", "revisit"):
            batch.append(record)
            batch_bytes += len(record.block) + record.length
        if batch_bytes >= MAX_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _capture(record: WarcRecord, archive: str) -> dict[str, Any]:
    fields = record.fields
    http_fields, payload = split_header(record.block)
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        payload_bytes = _number(http_fields.get("content-length"))
    else:
        expected_digest = digest
        digest = sha1_base32(payload)
        payload_bytes = len(payload)
        if algorithm == "sha1" and expected_digest != digest:
            raise ValueError(
                f"the payload at byte {record.offset} of {archive} doesn't have its digest"
            )
    url = fields.get("warc-target-uri")
    return {
        "page_id": _number(fields.get("warc-page-id")),
        "url": None if url == UNKNOWN_URL else url,
        "date": fields.get("warc-date"),
        "record_type": fields["warc-type"],
        "refers_to": _number(fields.get("warc-refers-to-page-id")),
        "payload_bytes": payload_bytes,
        "payload_digest": digest,
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
        "payload": payload,
    }


def _number(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
