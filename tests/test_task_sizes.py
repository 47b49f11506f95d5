"""Tests that the task count scales with the input while partition sizes stay bounded."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from aislemill import jobs, session
from aislemill.operators import groups
from tests.support.compare import collect_sorted_rows
from tests.support.tables import write_tables


def test_was_price_check_keeps_partition_sizes_bounded(
    spark, tmp_path, monkeypatch, any_groups
):
    prices = [
        {
            "record_id": 3 * stockcode + run_index,
            "store_id": 1,
            "stockcode": stockcode,
            "run_at": datetime(2026, 1, 1) + timedelta(days=28 * run_index),
            "instore_price": 5.0 - run_index,
            "instore_was_price": 5.0,
        }
        for stockcode in range(400)
        for run_index in range(3)
    ]
    with monkeypatch.context() as patch:
        patch.setattr(session, "ROWS_PER_TASK", 30, raising=False)
        patch.setattr(groups, "SAMPLE_FRACTION", 1.0)
        result_df = jobs.was_price_check(
            spark, write_tables(tmp_path, bundled_products=prices)
        )
    expected = [(4.0, 1, 5.0, "supported")] * 400 + [(3.0, 1, 4.0, "unsupported")] * 400
    assert (
        collect_sorted_rows(result_df, "price", "prior_count", "prior_high", "verdict")
        == expected
    )
    assert max(
        collect_sorted_rows(result_df.groupBy(F.spark_partition_id()).count(), "count")
    ) <= (60,)
