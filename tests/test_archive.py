"""Tests for the typed archives: deduplication, idempotent appends and listing summaries."""

from __future__ import annotations

import math
from datetime import datetime
from unittest.mock import Mock

from aislemill.feeds import BUNDLED_FEED
from aislemill.operators.copies import deduplicate
from aislemill.plans.load import archive
from aislemill.sinks.namespace import Namespace
from aislemill.sources.tables import read_table
from tests.support.compare import collect_sorted_rows
from tests.support.crawls import page_body, write_crawls
from tests.support.tables import write_tables


def test_deduplicate_keeps_one_row_per_key(spark, any_groups):
    df = spark.sql(
        "VALUES (1, 'a'), (2, 'b'), (2, 'b'), (NULL, 'c'), (NULL, 'c') AS t(id, text)"
    )
    assert collect_sorted_rows(deduplicate(df, ["id"]), "text", "id") == [
        ("a", 1),
        ("b", 2),
        ("c", None),
    ]


def test_repeated_append_does_not_read_response_bodies(spark, tmp_path, monkeypatch):
    data_dir = write_crawls(tmp_path / "in", (1, 1, {"pet": page_body({"Name": "x"})}))
    namespace = Namespace.for_job(spark, "kept", str(tmp_path))
    responses_df = read_table(spark, data_dir, "bundled_pages")
    namespace.replace(
        archive.ARCHIVE_TABLE, read_table(spark, data_dir, "bundled_products")
    )
    manifest_df = spark.sql(
        """VALUES (1L, 'pet', 1L, 1L, TIMESTAMP_NTZ '2026-04-01', 1L, 1L)
        AS t(crawl_id, slug, run_id, store_id, fetched_at, page_count, row_count)"""
    )
    parse_spy = Mock(wraps=archive.usable)
    monkeypatch.setattr(archive, "usable", parse_spy)
    for _ in range(2):
        archive.append_to_archive(
            namespace, BUNDLED_FEED, manifest_df, responses_df.union(responses_df)
        )
    assert collect_sorted_rows(
        namespace.read(archive.ARCHIVE_TABLE), "run_id", "name"
    ) == [(1, "x")]
    assert [bool(call.args[0].inputFiles()) for call in parse_spy.call_args_list] == [
        True,
        False,
    ]


def test_summarize_listings_uses_single_shuffle(spark, tmp_path, capsys):
    common_fields = {
        "run_id": 1,
        "store_id": 1,
        "run_at": datetime(2026, 1, 1),
        "slug": "pet",
    }
    values = [
        (1, "a", 1.0),
        (1, "b", 2.0),
        (2, "b", math.nan),
        (None, "c", -1.0),
        (None, None, 6.0),
    ]
    records = [
        {**common_fields, **dict(zip(("stockcode", "barcode", "instore_price"), row))}
        for row in values
    ]
    listings_df = read_table(
        spark, write_tables(tmp_path, bundled_products=records), "bundled_products"
    )
    summary_df = archive.summarize_listings(listings_df, BUNDLED_FEED)
    summary_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted_rows(
        summary_df, "records", "products", "codes", "mean_price"
    ) == [(5, 2, 3, 3.0)]
