"""Tests for crawl replay, which serves request batches from recorded responses."""

from __future__ import annotations

from aislemill import jobs
from aislemill.plans.crawl.replay import RecordedSite, lookup_recorded_responses
from tests.support.compare import collect_sorted_rows
from tests.support.crawls import page_body, write_crawls
from tests.support.tables import write_tables

REQUEST_SCHEMA = "feed STRING, crawl_id BIGINT, slug STRING, page INT"


def test_batch_lookup_returns_final_responses_and_reads_only_matching_key_ranges(
    spark, tmp_path
):
    # The response bodies are synthetic test data.
    attempts = [
        {
            "response_id": index,
            "crawl_id": index // 2,
            "slug": "pet",
            "page": 1,
            "status": 200,
            "body": str(index),
        }
        for index in range(400)
    ]
    data_dir = write_tables(tmp_path, bundled_pages=attempts * 2)
    site = RecordedSite(spark, data_dir, answers_per_range=40)
    batch_df = spark.createDataFrame(
        [("bundled", 7, "pet", 1), ("bundled", 7, "pet", 2)], REQUEST_SCHEMA
    )
    for responses_df in (
        site(batch_df),
        lookup_recorded_responses(spark, data_dir, batch_df),
    ):
        assert collect_sorted_rows(responses_df, "page", "status", "body") == [
            (1, 200, "15"),
            (2, None, None),
        ]
    assert not any(data_dir in file for file in site(batch_df).inputFiles())
    assert (
        site._pages.around(batch_df.selectExpr("*", "true AS after_count")).count()
        <= 25
    )


def test_replay_stores_each_response_once(spark, tmp_path):
    data_dir = write_crawls(
        tmp_path, (1, 1, {"pet": page_body({"Name": "x"}, total=25)})
    )
    stored = collect_sorted_rows(
        jobs.fetch_pages_live(spark, data_dir).fillna(-1, "page"), "page", "status"
    )
    assert stored == [(-1, 200), (0, 200), (1, 200), (2, None)]
