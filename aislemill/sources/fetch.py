"""Send HTTP requests from the executors, mapping a DataFrame of requests to a DataFrame of responses."""

from __future__ import annotations

import gzip
import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
import zlib
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime, timezone
from http import HTTPStatus
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from aislemill.feeds import STORE_PLACEHOLDER

HttpResponse = tuple[int | None, str | None]

# Takes a request row, with at least method, url and payload, and returns (status, body).
Transport = Callable[[Mapping[str, Any]], HttpResponse]

DEFAULT_CONNECTIONS = 8
RETRYABLE_STATUSES = (None, 429, 500, 502, 503, 504)

_RESPONSE_SCHEMA = (
    "status INT, body STRING, fetched_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"
)
_RESPONSES_PER_BATCH = 256


def http_transport(
    headers: Mapping[str, Mapping[str, str]] | None = None,
    timeout: float = 30.0,
    attempts: int = 3,
    pause: float = 1.0,
    open_url: Callable[..., Any] = urllib.request.urlopen,
    list_headers: Mapping[str, Mapping[str, str]] | None = None,
) -> Transport:
    """Create an HTTP transport, which returns ``(None, None)`` if a request gets no response.

    Gzip and deflate responses are decompressed, and a corrupt one is treated as no response. The
    transport also supports ``file:`` URLs, so a crawl can be dry-run against saved responses.

    Args:
        headers: Request headers per feed. They are never persisted. The ``{store_id}`` placeholder
            in a value, such as a cookie, is replaced with the request's store ID.
        timeout: Timeout in seconds for connecting and for each read.
        attempts: Maximum number of attempts when a request times out, is throttled or hits an outage.
        pause: Delay in seconds before the first retry, doubled for each further retry.
        list_headers: Per-feed headers used instead of ``headers`` for category list requests, such
            as an API key that must not be sent with page requests.
    """
    page_headers = headers or {}
    list_headers = {**page_headers, **(list_headers or {})}

    def build_headers(request: Mapping[str, Any]) -> dict[str, str]:
        feed_headers = (
            list_headers if request.get("page") is None else page_headers
        ).get(request.get("feed"), {})
        return {
            name: value.replace(STORE_PLACEHOLDER, str(request.get("store_id")))
            for name, value in feed_headers.items()
        }

    def decode_body(response: Any) -> str:
        content = response.read()
        encoding = response.headers.get("Content-Encoding", "").strip().lower()
        if encoding in ("gzip", "x-gzip"):
            content = gzip.decompress(content)
        elif encoding == "deflate":
            # Some servers omit the zlib header. If present, the low four bits of its first byte equal 8.
            has_zlib_header = content[:1] and content[0] & 0x0F == zlib.DEFLATED
            content = zlib.decompress(
                content, zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS
            )
        return content.decode(errors="replace")

    def send_once(request: Mapping[str, Any]) -> HttpResponse:
        payload = request["payload"]
        http_request = urllib.request.Request(
            urllib.parse.quote(request["url"], safe="%/:?&=@+,;"),
            data=None if payload is None else payload.encode(),
            headers={"Content-Type": "application/json", **build_headers(request)},
            method=request["method"],
        )
        try:
            try:
                response = open_url(http_request, timeout=timeout)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return response.status or HTTPStatus.OK.value, decode_body(response)
        except (OSError, EOFError, zlib.error, http.client.HTTPException):
            return None, None

    def send_with_retries(request: Mapping[str, Any]) -> HttpResponse:
        status, body = send_once(request)
        for retry in range(attempts - 1):
            if status not in RETRYABLE_STATUSES:
                break
            time.sleep(pause * 2**retry)
            status, body = send_once(request)
        return status, body

    return send_with_retries


def fetch(requests: DataFrame, transport: Transport, connections: int) -> DataFrame:
    """Send each request and add ``status``, ``body``, ``fetched_at`` and ``received_at``.

    At most ``connections`` requests are in flight; each connection processes one range partition,
    sorted by the leading columns. Every action on the result resends the requests, so write it
    once and read it back.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        timestamp_type = pa.timestamp("us")
        response_fields = [("status", pa.int32()), ("body", pa.string())]
        response_fields += [
            ("fetched_at", timestamp_type),
            ("received_at", timestamp_type),
        ]
        for batch in batches:
            arrow_schema = pa.schema([*batch.schema, *response_fields])
            for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                rows = batch.slice(offset, _RESPONSES_PER_BATCH).to_pylist()
                for row in rows:
                    sent_at = datetime.now(timezone.utc)
                    row["status"], row["body"] = transport(row)
                    row.update(
                        fetched_at=sent_at, received_at=datetime.now(timezone.utc)
                    )
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    output_schema = StructType(
        [*requests.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]
    )
    partitioned_df = requests.repartitionByRange(connections, *requests.columns)
    return partitioned_df.sortWithinPartitions(*requests.columns).mapInArrow(
        fetch_partition, output_schema
    )
