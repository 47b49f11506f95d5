"""Streaming results must not depend on arrival order, batch boundaries or crashes."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from aislemill.sources.tables import read_table
from aislemill.streaming.monitoring import FetchHealth, FetchSessions, RunMonitor
from aislemill.streaming.pages import BundledProducts, CategoryProgress
from aislemill.streaming.prices import CurrentPrices
from tests.support import captures
from tests.support.compare import collect_sorted_rows
from tests.support.odd_tables import START_TIME

ORDER_INDEPENDENT_JOBS = {
    "stream_category_ready": CategoryProgress,
    "stream_current_prices": CurrentPrices,
    "stream_fetch_health": FetchHealth,
    "stream_fetch_sessions": FetchSessions,
    "stream_ingest_bundled": BundledProducts,
    "stream_run_monitor": RunMonitor,
}


def stream_with_crash(spark, job_class, data_dir, work_dir, batch_filters):
    """Stream one batch per filter condition, crashing and restarting the job after the second batch is applied."""

    class CrashingJob(job_class):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise RuntimeError("crashed on purpose")

    for batch_index, condition in enumerate(batch_filters):
        for source in job_class.sources:
            read_table(spark, data_dir, source).where(condition).write.parquet(
                f"{work_dir}/in/{source}/{batch_index}"
            )
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="crashed on purpose"):
                CrashingJob(spark, f"{work_dir}/out").start(
                    f"{work_dir}/in"
                ).awaitTermination()
        job_class(spark, f"{work_dir}/out").start(f"{work_dir}/in").awaitTermination()
    return job_class(spark, f"{work_dir}/out")


def test_each_unusable_response_is_quarantined_once(spark, odd_tables, tmp_path):
    job = stream_with_crash(
        spark, BundledProducts, odd_tables, tmp_path, ["page < 2", "page > 0"]
    )
    responses = [
        row for row in captures.responses(odd_tables) if row["feed"] == "bundled"
    ]
    expected = {
        (row["response_id"], row["verdict"])
        for row in responses
        if row["verdict"] != "ok"
    }
    assert collect_sorted_rows(
        job.quarantine.read(), "response_id", "verdict"
    ) == sorted(expected)


def test_unfinished_run_is_overdue_only_after_its_deadline(spark, odd_tables, tmp_path):
    monitor = RunMonitor.replay(spark, odd_tables, str(tmp_path), deliveries=1)
    assert set(
        collect_sorted_rows(
            monitor.result(now=START_TIME).where(F.isnull("ended_at")), "outcome"
        )
    ) == {("Running",)}
    assert set(
        collect_sorted_rows(monitor.result().where(F.isnull("ended_at")), "outcome")
    ) == {("Overdue",)}
