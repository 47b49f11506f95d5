"""Tests for individual inputs that are unusually wide, deeply nested or long."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta

import pytest

from aislemill import jobs
from aislemill.functions.json_values import to_compact_json
from aislemill.operators.evaluation import with_parsed_json
from aislemill.plans.learning.categories import categorize, fit_category_model
from aislemill.plans.learning.promotions import with_offer_history
from aislemill.sinks.namespace import Namespace
from tests.support.compare import collect_sorted_rows
from tests.support.crawls import page_body, build_raw_page_body, write_crawls
from tests.support.tables import write_tables


def test_very_wide_and_very_deep_category_trees(spark, tmp_path):
    def build_node(slug, children=""):
        return f'{{"seoToken": {json.dumps(slug)}, "catalogGroupView": [{children}]}}'

    slugs, deep_tree = [f'}}"{level}' for level in range(600)], ""
    for slug in reversed(slugs):
        deep_tree = build_node(slug, deep_tree)
    wide_tree = build_node(
        "wide", ",".join(build_node(str(index)) for index in range(20_000))
    )
    crawl = {
        "feed": "results",
        "store_id": 1,
        "fetched_at": datetime(2026, 4, 1),
        "status": 200,
    }
    bodies = [
        build_node("", f"{tree},{build_node('flat')}")
        for tree in (deep_tree, wide_tree)
    ]
    category_lists = [
        {**crawl, "crawl_id": crawl_id, "body": body}
        for crawl_id, body in enumerate(bodies)
    ]
    expected = [
        *(
            (0, ".".join("0" * n), n, slugs[n - 1], "/".join(slugs[:n]), 600 - n)
            for n in range(1, 601)
        ),
        *((1, f"0.{n}", 2, str(n), f"wide/{n}", 0) for n in range(20_000)),
        (1, "0", 1, "wide", "wide", 20_000),
        *((crawl_id, "1", 1, "flat", "flat", 0) for crawl_id in (0, 1)),
    ]
    assert collect_sorted_rows(
        jobs.category_tree(spark, write_tables(tmp_path, category_lists=category_lists))
    ) == sorted(expected)


@pytest.mark.parametrize("levels", [1100, 5000])
def test_page_with_deeply_nested_record_is_read_without_data_loss(
    spark, tmp_path, levels
):
    nested_record = '{"k":' * levels + '[1,null,{"a":"]"}]' + "}" * levels
    data_dir = write_crawls(
        tmp_path, (1, 1, {"pet": build_raw_page_body(nested_record, '{"Stockcode":7}')})
    )
    flattened = collect_sorted_rows(
        jobs.flatten_records(spark, data_dir), "path", "number_value", "array_json"
    )
    assert flattened == [
        ("Stockcode", 7.0, None),
        (".".join("k" * levels), None, '[1,null,{"a":"]"}]'),
    ]
    assert collect_sorted_rows(
        jobs.scan_products_bundled(spark, data_dir), "item_pos", "stockcode"
    ) == [(0, None), (1, 7)]
    assert collect_sorted_rows(jobs.scan_bundles_raw(spark, data_dir), "bundle") == [
        (f'{{"Products":[{nested_record},{{"Stockcode":7}}]}}',)
    ]


def test_deeply_nested_values_are_loaded_into_the_raw_table(spark, tmp_path):
    nested_array = "[" * 1100 + '"a%b+c"' + "]" * 1100
    data_dir = write_crawls(
        tmp_path / "in",
        (1, 1, {"pet": build_raw_page_body('{"k":' * 300 + nested_array + "}" * 300)}),
    )
    jobs.ingest_bundled(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(
        Namespace.for_job(spark, "bundled", str(tmp_path)).read("raw_PetProducts"),
        "k" * 300,
    ) == [(nested_array,)]


def test_deeply_nested_json_is_strictly_validated(spark):
    # The malformed JSON strings are synthetic test data.
    valid = ["", '{"\\"[":{}},[],1']
    invalid = ["[}", "{]", "[] []", "{[]: 1}", "1,", '"', "{'a': 1}", "[", "]"]
    texts = {
        fragment: "[" * 1198 + fragment + "]" * 1198 for fragment in valid + invalid
    }
    parsed_df = with_parsed_json(
        spark.createDataFrame(list(texts.items()), ["core", "text"]), "text", "value"
    )
    assert dict(
        parsed_df.select("core", to_compact_json("value")).collect()
    ) == texts | dict.fromkeys(invalid)


def test_huge_total_reports_missing_pages_as_one_range(spark, tmp_path):
    data_dir = write_crawls(
        tmp_path / "in", (1, 1, {"pet": page_body({"Name": "x"}, total=99_999_999)})
    )
    assert collect_sorted_rows(
        jobs.ingest_bundled(spark, data_dir, str(tmp_path)), "run_status", "row_count"
    ) == [("Completed", 1)]
    assert jobs.dump_bundles(spark, data_dir, str(tmp_path)).count() == 1
    for label, table in (("bundled", "rejects"), ("dump", "dump_problems")):
        problems_df = Namespace.for_job(spark, label, str(tmp_path)).read(table)
        assert collect_sorted_rows(problems_df, "verdict", "page", "last_page") == [
            ("missing", 2, 4_166_667)
        ]
    assert collect_sorted_rows(jobs.stream_category_ready(spark, data_dir)) == [
        (1, "pet", 4_166_667, 1, None)
    ]


def test_category_model_does_not_truncate_a_large_vocabulary(spark):
    name_expr = "translate(string(id), '0123456789', 'abcdefghij')"
    products_df = spark.range(120_000).selectExpr(
        f"{name_expr} AS name", "string(id % 3) AS label"
    )
    assert (
        categorize(products_df, fit_category_model(products_df))
        .where("predicted = label")
        .count()
        == 120_000
    )


def test_offer_history_includes_an_offer_from_sixty_weeks_earlier(spark):
    weeks = [
        (1, date(2026, 1, 7) + timedelta(weeks=week), week == 0) for week in (0, 59, 60)
    ]
    history_df = with_offer_history(
        spark.createDataFrame(weeks, ["stockcode", "offer_week", "on_offer"])
    )
    assert collect_sorted_rows(history_df, "seen", "offered", "offered_4", "offered_7")[
        -1
    ] == (2, 1, 1, 0)
