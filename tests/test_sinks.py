"""Tests for sink round trips and for the stored state after a failed write."""

from __future__ import annotations

import json
import math
import sys
import uuid
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aislemill.sinks import merge_table
from aislemill.sinks.json_folders import read_json_lines, write_json_folders
from aislemill.sinks.merge_table import MergeTable
from aislemill.sinks.namespace import Namespace
from aislemill.sinks.run_log import RunLog
from aislemill.sources.tables import SCHEMAS
from aislemill.storage import get_shared_folder
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def namespace(spark, tmp_path):
    return Namespace.for_job(spark, "trial", str(tmp_path))


def inject_failure(df):
    return df.where(F.raise_error("stopped on purpose").isNull())


def test_partitioned_variant_values_are_stored_without_shredding(
    spark, namespace, tmp_path
):
    df = spark.sql("""SELECT parse_json('{"a":1,"b":{"c":"x"}}') AS record""")
    namespace.replace_parts("records", df, F.lit("only"), ["only"])
    (file,) = tmp_path.rglob("*.parquet")
    assert sorted(pq.read_metadata(file).schema.names) == ["metadata", "value"]
    assert collect_sorted_rows(
        namespace.read("records").select(F.to_json("record"))
    ) == [('{"a":1,"b":{"c":"x"}}',)]


def test_load_overwrites_rows_and_schema(spark, namespace):
    namespace.load("raw_CaféProducts", spark.range(3))
    assert namespace.load("RAW_CAFÉPRODUCTS", spark.sql("SELECT 'x' AS `a.b`")) == 1
    stored_df = spark.table(namespace.identifier("raw_CaféProducts"))
    assert (stored_df.columns, collect_sorted_rows(stored_df)) == (["a.b"], [("x",)])
    assert not namespace.exists("raw_CafeProducts")


def test_empty_failed_and_rejected_loads_leave_the_table_unchanged(spark, namespace):
    namespace.load("kept", spark.range(2))
    assert namespace.load("kept", spark.range(5).where("id < 0").toDF("other")) == 0
    with pytest.raises(PySparkException, match="stopped on purpose"):
        namespace.load("kept", inject_failure(spark.range(5)))
    with pytest.raises(ValueError, match="upsert"):
        namespace.load("kept", spark.range(5), "upsert")
    assert collect_sorted_rows(spark.table(namespace.identifier("kept"))) == [
        (0,),
        (1,),
    ]


def test_new_catalog_recovers_the_latest_complete_commit(spark, namespace, tmp_path):
    for row_count in (1, 2):
        namespace.load("kept", spark.range(row_count))
    (tmp_path / "trial/table=kept/_commit_0.json").write_text("")
    reopened = Namespace(spark, f"other_{uuid.uuid4().hex}", namespace.location)
    assert spark.table(reopened.identifier("kept")).count() == 2


def test_managed_table_is_never_dropped(spark, namespace):
    spark.range(4).write.saveAsTable(namespace.identifier("foreign"))
    with pytest.raises(ValueError, match="not made here"):
        namespace.load("foreign", spark.range(1))
    assert spark.table(namespace.identifier("foreign")).count() == 4


def test_routed_load_overwrites_only_the_target_tables(spark, namespace):
    for table in ("Old", "Unrelated"):
        namespace.load(table, spark.range(2))
    namespace.load_routed(
        spark.sql("VALUES ('Old', 'a'), ('Né', 'b') t(route, text)"),
        "route",
        ["Old", "Né"],
    )
    assert collect_sorted_rows(namespace.read_routed("route", ["Old", "Né"])) == [
        ("a", "Old"),
        ("b", "Né"),
    ]
    assert spark.table(namespace.identifier("Old")).columns == ["text"]
    assert namespace.read("Unrelated").count() == 2


def test_run_log_rejects_existing_and_duplicate_keys(spark, namespace):
    def make_batch(*runs):
        rows = [
            (run_id, "bundled", datetime(2026, 1, 5), "Started", "{}", text)
            for run_id, text in runs
        ]
        return spark.createDataFrame(rows, SCHEMAS["run_logs"])

    log = RunLog(namespace)
    assert log.next_run_id("bundled") == 1
    assert log.append(make_batch((1, "first"))).isEmpty()
    initial_files = set(log.read().inputFiles())
    rejected_df = log.append(make_batch((1, "changed"), (7, "new"), (7, "new")))
    assert collect_sorted_rows(rejected_df, "run_id", "run_log", "refused_rows") == [
        (1, "changed", 1),
        (7, "new", 1),
    ]
    assert collect_sorted_rows(
        spark.table(namespace.identifier(log.table)), "run_id", "run_log"
    ) == [(1, "first"), (7, "new")]
    assert initial_files < set(log.read().inputFiles())
    assert (log.next_run_id("bundled"), log.next_run_id("results")) == (8, 1)


def test_json_partitions_are_overwritten_independently(spark, tmp_path):
    def write_partitions(text, *slugs):
        write_json_folders(
            spark.createDataFrame([(s, text) for s in slugs], "slug string, a string"),
            str(tmp_path),
        )

    unchanged = dict.fromkeys(["Pet", "", "007", "a/b é", '"~', "я" * 100], "é\n")
    write_partitions("é\n", "pet", *unchanged)
    write_partitions(None, "pet")
    stored = {
        slug: json.loads(line)
        for slug, line in collect_sorted_rows(read_json_lines(spark, str(tmp_path)))
    }
    assert stored == {
        slug: {"slug": slug, "a": text}
        for slug, text in {**unchanged, "pet": None}.items()
    }


class TestMergeTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        def sum_by_id(df):
            return df.groupBy("id").agg(F.sum("n").alias("n"))

        return lambda: MergeTable(
            spark, str(tmp_path), "id BIGINT, n BIGINT", sum_by_id
        )

    @pytest.fixture
    def ones(self, spark):
        return lambda row_count: spark.range(row_count).withColumn("n", F.lit(1))

    def test_small_batch_merge_is_idempotent_and_writes_only_its_own_rows(
        self, spark, table, ones, tmp_path
    ):
        table().merge(0, ones(30_000))
        for _ in range(2):
            table().merge(1, ones(20))
        assert collect_sorted_rows(table().read()) == [
            (key, 2 if key < 20 else 1) for key in range(30_000)
        ]
        assert spark.read.parquet(f"{tmp_path}/delta-*").count() == 30_020

    def test_small_deltas_are_compacted_without_rewriting_the_large_delta(
        self, table, ones, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(merge_table, "FAN_IN", 3)
        table().merge(0, ones(1000))
        large_delta_files = set(table().read().inputFiles())
        for batch_id in range(1, 13):
            table().merge(batch_id, ones(0 if batch_id == 9 else 2))
        assert collect_sorted_rows(table().read().where("n > 1")) == [(0, 12), (1, 12)]
        assert large_delta_files <= set(table().read().inputFiles())
        assert len(list(tmp_path.glob("delta-*"))) <= 6

    def test_failed_merge_preserves_the_previous_state(self, table, ones):
        for batch_id in (0, 1):
            table().merge(batch_id, ones(3))
        with pytest.raises(PySparkException, match="stopped on purpose"):
            table().merge(2, inject_failure(ones(3)))
        assert (table().last_batch, collect_sorted_rows(table().read(), "n")) == (
            1,
            [(2,)] * 3,
        )


def test_shared_folder_requires_a_checkpoint_dir_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
