"""Streaming jobs that monitor feed health, per-store fetch sessions and overdue runs."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislemill.feeds import FEEDS
from aislemill.functions.times import interval, period_number
from aislemill.operators.groups import SkewAwareGroups
from aislemill.operators.temporal import asof_join
from aislemill.sinks.run_log import COMPLETED, ERROR, LOG_KEY, STARTED
from aislemill.sources.responses import is_success, throttled
from aislemill.sources.run_history import RUN_KEY
from aislemill.streaming.job import StreamingJob, deduplicate_stream

HEALTH_WINDOW = "60 minutes"
HEALTH_SLIDE = "15 minutes"
LATENESS_THRESHOLD = "10 minutes"
SESSION_GAP = "5 minutes"
RUN_TIME_LIMIT = "15 minutes"

_HEALTH_METRICS = ("responses", "failures", "throttled", "late", "body_bytes")


class FetchHealth(StreamingJob):
    """Aggregates each feed's request volume, failures and late arrivals over sliding fetch-time windows."""

    sources = tuple(feed.pages_table for feed in FEEDS.values())
    arrival_column = "received_at"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        metric_fields = ", ".join(f"{name} BIGINT" for name in _HEALTH_METRICS)
        schema = f"feed STRING, window_start TIMESTAMP_NTZ, {metric_fields}"
        sums = [F.sum(name).alias(name) for name in _HEALTH_METRICS]
        self.windows = self.table(
            "windows", schema, lambda df: df.groupBy("feed", "window_start").agg(*sums)
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        tagged_streams = [
            stream.withColumn("feed", F.lit(feed))
            for feed, stream in zip(FEEDS, streams)
        ]
        is_late = F.col("received_at") > F.col("fetched_at") + interval(
            LATENESS_THRESHOLD
        )
        values = (
            F.lit(1),
            ~is_success(),
            throttled(),
            is_late,
            F.zeroifnull(F.octet_length("body")),
        )
        metric_cols = [
            value.cast("long").alias(name)
            for name, value in zip(_HEALTH_METRICS, values)
        ]
        responses = reduce(DataFrame.union, tagged_streams)
        return deduplicate_stream(
            responses.select("feed", "response_id", "fetched_at", *metric_cols)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = batch_df.withColumn(
            "window", F.window("fetched_at", HEALTH_WINDOW, HEALTH_SLIDE)
        )
        metrics = windowed_df.selectExpr(
            "feed", "window.start AS window_start", *_HEALTH_METRICS
        )
        self.windows.merge(batch_id, metrics)

    def result(self) -> DataFrame:
        return self.windows.read()


class FetchSessions(StreamingJob):
    """Sessionizes each store's bundled requests, splitting on gaps of more than five minutes.

    The table has one row per session and crawl. A late response can merge two stored sessions.
    """

    sources = ("bundled_pages",)
    arrival_column = "received_at"
    unused_columns = ("body",)

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = """
            store_id BIGINT, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, crawl_id BIGINT,
            responses BIGINT, failures BIGINT"""
        self.sessions = self.table("sessions", schema, _merge_sessions)

    def prepare(self, pages: DataFrame) -> DataFrame:
        failures = (~is_success()).cast("long").alias("failures")
        responses = pages.select(
            "response_id", "store_id", "crawl_id", "fetched_at", failures
        )
        return deduplicate_stream(responses).selectExpr(
            "store_id",
            "fetched_at AS started_at",
            "fetched_at AS ended_at",
            "crawl_id",
            "1L AS responses",
            "failures",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sessions.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        sessions = self.sessions.read().groupBy("store_id", "started_at", "ended_at")
        return sessions.agg(
            F.sum("responses").alias("responses"),
            F.sum("failures").alias("failures"),
            F.count("*").alias("crawls"),
        )


def _merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each store's activity intervals that are at most ``SESSION_GAP`` apart.

    Intervals that start in the same gap-sized time bucket always merge. The window functions run over
    those buckets, so partition size is bounded by the time range regardless of a store's request volume.
    """
    spans = spans.withColumn("cell", period_number(F.col("started_at"), SESSION_GAP))
    bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    sums = F.sum("responses").alias("responses"), F.sum("failures").alias("failures")
    store_window = Window.partitionBy("store_id").orderBy("cell")
    prev_max_end = F.max("ended_at").over(
        store_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("store_id", "session")
    time_buckets = (
        spans.groupBy("store_id", "cell")
        .agg(*bounds)
        .withColumn("opens", F.col("started_at") > prev_max_end + interval(SESSION_GAP))
        .withColumn("session", F.count_if("opens").over(store_window))
        .withColumn("started_at", F.min("started_at").over(session_window))
        .withColumn("ended_at", F.max("ended_at").over(session_window))
    )
    return (
        spans.groupBy("store_id", "cell", "crawl_id")
        .agg(*sums)
        .join(time_buckets, ["store_id", "cell"])
        .groupBy("store_id", "started_at", "ended_at", "crawl_id")
        .agg(*sums)
    )


class RunMonitor(StreamingJob):
    """Matches each run's start event to its first end event within the time limit."""

    sources = ("run_logs",)
    arrival_column = "run_timestamp"
    unused_columns = ("run_config", "run_log")

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = (
            "run_id BIGINT, feed STRING, run_timestamp TIMESTAMP_NTZ, run_status STRING"
        )
        self.statuses = self.table("statuses", schema, lambda df: df.distinct())

    def prepare(self, log_df: DataFrame) -> DataFrame:
        return log_df.where(F.col("run_status").isin(STARTED, COMPLETED, ERROR)).select(
            *LOG_KEY
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.statuses.merge(batch_id, batch_df)

    def runs(self) -> DataFrame:
        """Return each start event with ``ended_at`` and ``outcome``, both null if it didn't end in time."""
        statuses = self.statuses.read()
        is_start = F.col("run_status") == STARTED
        outcome = F.expr(
            f"if(any(run_status = '{ERROR}'), '{ERROR}', '{COMPLETED}') AS outcome"
        )
        end_events = (
            statuses.where(~is_start).groupBy(*RUN_KEY, "run_timestamp").agg(outcome)
        )
        run_groups = SkewAwareGroups.measure(statuses, RUN_KEY)
        return asof_join(
            statuses.where(is_start),
            end_events,
            run_groups,
            "run_timestamp",
            RUN_TIME_LIMIT,
            forward=True,
        ).selectExpr(
            *RUN_KEY,
            "run_timestamp AS started_at",
            "event.run_timestamp AS ended_at",
            "event.outcome",
        )

    def result(self, now: datetime | None = None) -> DataFrame:
        """Mark runs without an end as Overdue, or Running if still within the time limit at ``now`` (UTC)."""
        default_outcome = F.lit("Overdue")
        if now:
            deadline = F.col("started_at") + interval(RUN_TIME_LIMIT)
            is_within_limit = deadline >= F.lit(now.isoformat()).cast("timestamp_ntz")
            default_outcome = F.when(is_within_limit, "Running").otherwise(
                default_outcome
            )
        return self.runs().withColumn("outcome", F.coalesce("outcome", default_outcome))


def stream_fetch_health(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream both feeds' responses into one-hour windows that slide every 15 minutes."""
    return FetchHealth.replay(spark, data_dir, target).result()


def stream_fetch_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the bundled responses into sessions, which reveal stalls and overlapping crawls."""
    return FetchSessions.replay(spark, data_dir, target).result()


def stream_run_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the audit log and flag the runs that did not end within 15 minutes."""
    return RunMonitor.replay(spark, data_dir, target).result()
