"""Tests for the side outputs of jobs: quarantine, report and reject tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aislemill import jobs
from aislemill.plans.extract.dumps import load_dump
from aislemill.sinks.namespace import Namespace
from tests.support import captures, expected_crawl, expected_extract
from tests.support.compare import collect_sorted_rows
from tests.support.expected_crawl import MALFORMED_VERDICTS
from tests.support.tables import rows_of


@pytest.fixture
def run(spark, odd_tables, tmp_path):
    """Provide a function that runs a job on the edge-case tables and returns its result and output namespace."""

    def run_job(job, label, **options):
        result = job(spark, odd_tables, str(tmp_path), **options)
        return result, Namespace.for_job(spark, label, str(tmp_path))

    return run_job


def test_unreadable_category_lists_are_reported(run, odd_tables):
    _, output = run(jobs.plan_categories, "categories")
    category_lists = [
        crawl
        for crawl in rows_of(odd_tables, "category_lists")
        if crawl["feed"] in captures.FEEDS
    ]
    expected = [
        (crawl["crawl_id"], crawl["body"])
        for crawl in category_lists
        if captures.parse_top_level_categories(crawl) is None
    ]
    assert (
        collect_sorted_rows(output.read("unreadable_lists"), "crawl_id", "body")
        == expected
        != []
    )


def test_unreadable_template_files_are_reported(run):
    templates_df, output = run(jobs.limit_templates, "templates", first=3)
    assert collect_sorted_rows(
        output.read("unreadable_templates"), "store_id", "verdict"
    ) == [(2, "bad_shape"), (7, "bad_json")]
    assert collect_sorted_rows(templates_df.where("store_id = 1"), "template_pos") == [
        (0,),
        (1,),
        (2,),
    ]


def test_each_unusable_response_is_quarantined_once(run, odd_tables):
    _, output = run(jobs.validate_responses, "responses")
    columns = "feed", "response_id", "verdict", "body"
    unusable = [row for row in captures.responses(odd_tables) if row["verdict"] != "ok"]
    assert collect_sorted_rows(output.read("quarantine"), *columns) == sorted(
        captures.group_rows(unusable, *columns)
    )


def test_replay_accepts_a_custom_source_and_lists_requests_to_refetch(run, odd_tables):
    def fetch_counts_only(requests, feed):
        body_expr = """'{"TotalRecordCount": 1}' AS body"""
        return requests.where("page = 0").selectExpr(
            "*", "1L AS response_id", "200 AS status", body_expr
        )

    _, output = run(jobs.replay_page_fetch, "replay", source=fetch_counts_only)
    refetch_df = output.read("refetch")
    payloads = [
        (row["payload"],)
        for row in expected_crawl.plan_bundled_requests(odd_tables)
        if row["page"]
    ]
    urls = [(row["url"],) for row in expected_crawl.plan_results_requests(odd_tables)]
    assert collect_sorted_rows(
        refetch_df.where("method = 'POST'"), "payload"
    ) == sorted(payloads)
    assert collect_sorted_rows(refetch_df.where("method = 'GET'"), "url") == sorted(
        urls
    )
    assert output.read("responses").where("page = 0 AND body IS NULL").isEmpty()


def test_unioned_table_preserves_all_values(run, odd_tables):
    _, output = run(jobs.union_drifting_pages, "stacked")
    stored_rows = output.read("products").drop(*captures.POSITION_KEY).collect()
    non_null_count = sum(value is not None for row in stored_rows for value in row)
    assert non_null_count == len(list(expected_extract.flatten_records(odd_tables)))


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
def test_dump_reports_skipped_pages_and_cancelled_categories(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    dumped_df = jobs.dump_bundles(spark, data_dir, str(tmp_path))
    problems_df = Namespace.for_job(spark, "dump", str(tmp_path)).read("dump_problems")
    template_keys = {
        ("bundled", row["store_id"], row["slug"])
        for row in captures.templates(data_dir)
    }
    expected = [
        (
            count_row["crawl_id"],
            count_row["slug"],
            page["page"],
            page["verdict"],
            page["verdict"] in MALFORMED_VERDICTS,
        )
        for count_row in captures.counts(data_dir)
        if (count_row["feed"], count_row["store_id"], count_row["slug"])
        in template_keys
        for page in captures.get_expected_attempts(data_dir, count_row)
        if page["verdict"] != "ok"
    ]
    pages_df = problems_df.where("page > 0").withColumn(
        "page", F.explode(F.sequence("page", "last_page"))
    )
    assert collect_sorted_rows(
        pages_df, *captures.REQUEST_KEY, "verdict", "cancels_dump"
    ) == sorted(expected)
    assert (
        expected
        and dumped_df.join(
            problems_df.where("cancels_dump"), ["crawl_id", "slug"]
        ).isEmpty()
    )


def test_unreadable_dump_entries_are_quarantined(spark, tmp_path):
    valid_line = '{"crawl_id":1,"page":1,"bundle_pos":0,"bundle":{"Products":[{"Stockcode":5,"InstorePrice":2}]}}'
    # Synthetic, deliberately corrupted lines.
    invalid_lines = sorted(
        [
            valid_line[:-2],
            valid_line + "}",
            "[]",
            '{"crawl_id":1,"page":1,"bundle_pos":1}',
        ]
    )
    (tmp_path / "dump/slug=007").mkdir(parents=True)
    (tmp_path / "dump/slug=007/part.json").write_text(
        "\n".join([valid_line, *invalid_lines])
    )
    output = Namespace.for_job(spark, "reload", str(tmp_path))
    assert collect_sorted_rows(load_dump(str(tmp_path / "dump"), output)) == [
        (1, "007", 1, 0, 1, 1, 2.0, 2.0)
    ]
    assert collect_sorted_rows(output.read("products"), "slug", "stockcode") == [
        ("007", 5)
    ]
    assert collect_sorted_rows(output.read("unreadable_entries"), "line") == [
        (line,) for line in invalid_lines
    ]


def test_slugs_with_colliding_table_names_are_rejected(run):
    _, output = run(jobs.load_category_tables, "snapshots")
    assert collect_sorted_rows(output.read("refused_slugs"), "slug") == [
        ("PET",),
        ("pet",),
    ]
    assert not output.exists("raw_PetProducts")
    assert (
        "additional_attributes.maximum_size"
        in output.read("raw_CaféCornerProducts").columns
    )


def test_flat_table_replaces_nested_fields_with_dotted_columns(run):
    _, output = run(jobs.overwrite_flat_table, "flat")
    columns = output.spark.table(output.identifier("products")).columns
    assert "pricing.unit.price" in columns and "pricing" not in columns


def test_price_outliers_are_quarantined_with_all_columns(run, odd_tables):
    _, output = run(jobs.price_outliers, "quality")
    assert set(output.read("suspect_prices").columns) > set(
        rows_of(odd_tables, "bundled_products")[0]
    )


def test_records_without_a_stockcode_are_rejected_once(run, odd_tables):
    _, output = run(jobs.merge_current_catalog, "catalog")
    expected = {
        (row["record_id"],)
        for row in rows_of(odd_tables, "bundled_products")
        if row["stockcode"] is None
    }
    assert collect_sorted_rows(output.read("rejects"), "record_id") == sorted(expected)
