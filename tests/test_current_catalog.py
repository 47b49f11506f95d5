"""Tests for the current catalog backfill and its staged intermediate data."""

from __future__ import annotations

from datetime import datetime

from aislemill import jobs, session
from aislemill.plans.catalog import current
from aislemill.sinks.namespace import Namespace
from aislemill.storage import stage
from tests.support.compare import collect_sorted_rows
from tests.support.tables import write_tables


def test_stages_months_in_small_column_pruned_partitions_and_keeps_full_rejected_rows(
    spark, tmp_path, monkeypatch
):
    staged_dfs = []

    def stage_spy(df, *partition_by):
        staged_dfs.append(stage(df, *partition_by))
        return staged_dfs[-1]

    monkeypatch.setattr(current, "stage", stage_spy)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10, raising=False)
    common_fields = {
        "store_id": 1,
        "run_at": datetime(2026, 1, 1),
        "loaded_at": datetime(2026, 1, 2),
        "brand": "b",
    }
    records = [
        {
            **common_fields,
            "record_id": record_id,
            "stockcode": record_id % 2 if record_id else None,
        }
        for record_id in range(100)
    ]
    catalog_df = jobs.merge_current_catalog(
        spark, write_tables(tmp_path / "in", bundled_products=records), str(tmp_path)
    )
    assert collect_sorted_rows(catalog_df, "stockcode", "record_id") == [
        (0, 98),
        (1, 99),
    ]
    rejects_df = Namespace.for_job(spark, "catalog", str(tmp_path)).read("rejects")
    assert collect_sorted_rows(rejects_df, "record_id", "brand") == [(0, "b")]
    assert max(
        collect_sorted_rows(
            staged_dfs[0].groupBy("_metadata.file_path").count(), "count"
        )
    ) <= (20,)
    assert staged_dfs[0].where("brand IS NOT NULL").count() == 1
