"""Replay a request plan against captured responses to find the requests that need refetching."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import Feed, union_feeds
from aislemill.functions.paging import COUNT_PAGE
from aislemill.functions.times import utc_now
from aislemill.operators.evaluation import prevent_broadcast
from aislemill.operators.key_ranges import KeyRanges
from aislemill.plans.crawl.requests import plan_requests_from_captures
from aislemill.session import task_count
from aislemill.sinks.namespace import Namespace
from aislemill.sources.categories import get_final_lists
from aislemill.sources.fetch import DEFAULT_CONNECTIONS, Transport, fetch
from aislemill.sources.responses import REQUEST_KEY, check_responses, final_attempts
from aislemill.sources.tables import read_table

# Takes a feed's planned requests and returns their attempts, with the schema of a pages table.
AnswerSource = Callable[[DataFrame, Feed], DataFrame]

_REQUEST_COLUMNS = ["crawl_id", "category_pos", "page", "feed", "method", "slug"]
_MESSAGE_COLUMNS = ["store_id", "url", "payload"]


def join_final_attempts(
    requests: DataFrame, attempts: DataFrame, feed: Feed
) -> DataFrame:
    """Left-join each request to its final attempt, adding the ``verdict`` and ``attempts`` count."""
    response_cols = ["response_id", "status", "body"]
    final_responses = check_responses(
        final_attempts(attempts.select(*REQUEST_KEY, *response_cols)), feed
    )
    attempt_counts = attempts.groupBy(*REQUEST_KEY).agg(
        F.count_distinct("response_id").alias("attempts")
    )
    responses = attempt_counts.join(
        prevent_broadcast(
            final_responses.select(*REQUEST_KEY, *response_cols, "verdict")
        ),
        REQUEST_KEY,
    )
    return requests.join(prevent_broadcast(responses), REQUEST_KEY, "left").fillna(
        0, "attempts"
    )


def lookup_recorded_responses(
    spark: SparkSession, data_dir: str, requests: DataFrame
) -> DataFrame:
    """Like ``fetch``, but look up responses in the captures. Unmatched requests get a null response."""
    if "page" in requests.columns:
        join_keys = ["feed", *REQUEST_KEY]
        captured = union_feeds(
            lambda feed: final_attempts(read_table(spark, data_dir, feed.pages_table))
        )
    else:
        join_keys = ["crawl_id"]
        captured = get_final_lists(read_table(spark, data_dir, "category_lists"))
    responses = requests.join(
        prevent_broadcast(captured.select(*join_keys, "status", "body")),
        join_keys,
        "left",
    )
    return responses.withColumns({"fetched_at": utc_now(), "received_at": utc_now()})


@dataclass(frozen=True)
class RecordedSite:
    """A variant of :func:`lookup_recorded_responses` for a crawler's many batches of adjacent keys.

    The captures are range-partitioned once, in the crawler's request order. Each batch is
    broadcast-joined to the ranges it overlaps, so its cost is independent of the other captures.
    """

    spark: SparkSession
    data_dir: str
    answers_per_range: int = 10_000

    def __call__(self, batch: DataFrame) -> DataFrame:
        is_page_batch = "page" in batch.columns
        captures, requests = (
            (self._pages, _with_phase(batch)) if is_page_batch else (self._lists, batch)
        )
        join_keys = list(captures.keys)
        candidates = captures.around(requests)
        matched = candidates.select(*join_keys, "status", "body").join(
            F.broadcast(requests), join_keys
        )
        responses = matched.unionByName(
            requests.join(candidates, join_keys, "left_anti"), allowMissingColumns=True
        )
        timestamps = {"fetched_at": utc_now(), "received_at": utc_now()}
        return responses.select(*batch.columns, "status", "body").withColumns(
            timestamps
        )

    @cached_property
    def _lists(self) -> KeyRanges:
        return self._final(
            read_table(self.spark, self.data_dir, "category_lists"),
            ["crawl_id", "feed"],
            "fetched_at",
        )

    @cached_property
    def _pages(self) -> KeyRanges:
        pages = union_feeds(
            lambda feed: read_table(self.spark, self.data_dir, feed.pages_table)
        )
        return self._final(
            _with_phase(pages), ["feed", "after_count", *REQUEST_KEY], "response_id"
        )

    def _final(
        self, attempts: DataFrame, key_cols: list[str], order_col: str
    ) -> KeyRanges:
        num_ranges = task_count(self.spark, attempts.count(), self.answers_per_range)
        return KeyRanges.of_latest(
            attempts.select(*key_cols, order_col, "status", "body"),
            key_cols,
            [order_col],
            num_ranges,
        )


def _with_phase(pages: DataFrame) -> DataFrame:
    return pages.withColumn("after_count", F.col("page") > COUNT_PAGE)


def summarize_responses(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each response's feed, request key, ``extra_cols``, status and body size in bytes."""
    body_bytes = F.octet_length("body").cast("long").alias("body_bytes")
    return responses.select("feed", *REQUEST_KEY, *extra_cols, "status", body_bytes)


def fetch_pages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    transport: Transport | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Fetch the planned requests of both feeds and write the results to the ``responses`` table.

    Requests are sent over ``transport``. Without one, responses are replayed from the captures.
    """
    requests = union_feeds(
        lambda feed: plan_requests_from_captures(spark, data_dir, feed)
    ).select(*_REQUEST_COLUMNS, *_MESSAGE_COLUMNS)
    responses = (
        fetch(requests, transport, connections)
        if transport
        else lookup_recorded_responses(spark, data_dir, requests)
    )
    return summarize_responses(
        Namespace.for_job(spark, "fetch", target).replace("responses", responses),
        "category_pos",
    )


def replay_page_fetch(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: AnswerSource | None = None,
) -> DataFrame:
    """Replay the planned requests of both feeds against the captures, or against a custom ``source``.

    Responses are written with their bodies to the ``responses`` table. Requests without a valid
    response are written to the ``refetch`` table, ready to be resent.
    """

    def replay_feed(feed: Feed) -> DataFrame:
        requests = plan_requests_from_captures(spark, data_dir, feed).select(
            *_REQUEST_COLUMNS, *_MESSAGE_COLUMNS
        )
        attempts = (
            source(requests, feed)
            if source
            else read_table(spark, data_dir, feed.pages_table)
        )
        return join_final_attempts(requests, attempts, feed)

    output = Namespace.for_job(spark, "replay", target)
    derived_cols = {
        "body_bytes": F.octet_length("body").cast("long"),
        "refetch": F.expr("verdict IS DISTINCT FROM 'ok'"),
    }
    responses = output.replace(
        "responses", union_feeds(replay_feed).withColumns(derived_cols)
    )
    output.report(
        "refetch",
        responses.where("refetch").select(*_REQUEST_COLUMNS, *_MESSAGE_COLUMNS),
    )
    return responses.select(
        *_REQUEST_COLUMNS, "attempts", "response_id", "status", *derived_cols
    )
