"""Serialize and parse WARC 1.1 records. Each is a separate gzip member, allowing random access by offset."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

COMPRESSION_LEVEL = 3
READ_BUFFER_BYTES = 2**16

_LINE_END, _BLANK_LINE = "\r\n", b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A record's header fields (keyed by lowercase name), content block, and gzip member offset and length."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is ``None``."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return _LINE_END.join(lines).encode() + _BLANK_LINE


def split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    raw_header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in raw_header.decode(errors="replace").split(_LINE_END)[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def pack_record(fields: Mapping[str, object], block: bytes) -> bytes:
    record = (
        header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )
    return gzip.compress(record, COMPRESSION_LEVEL, mtime=0)


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Stream the records of a ``.warc.gz`` file, holding one in memory at a time. Raises on a corrupt file."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BUFFER_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        parts = [decompressor.decompress(buffer)]
        length = len(buffer)
        while not decompressor.eof:
            if not (chunk := stream.read(READ_BUFFER_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut off")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        buffer = decompressor.unused_data
        length -= len(buffer)
        fields, body = split_header(b"".join(parts))
        block = body.removesuffix(_BLANK_LINE)
        if fields.get("content-length") != str(len(block)):
            raise ValueError(f"the gzip member at byte {offset} is not one WARC record")
        yield WarcRecord(fields, block, offset, length)
        offset += length
