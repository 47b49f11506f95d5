"""Tests with hand-computed results for values that are easily corrupted during processing."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from aislemill import jobs
from tests.support.compare import collect_sorted_rows
from tests.support.crawls import page_body, build_raw_page_body, write_crawls


@pytest.mark.parametrize("job", [jobs.dump_bundles, jobs.scan_bundles_raw])
def test_bundles_preserve_numeric_precision_and_long_slugs(spark, tmp_path, job):
    records = {
        "я"
        * 100: '{"a": 12345678901234567.89, "b": [-1, 0.5], "c\\" 1": "2 \\\\", "d": true}',
        "я"
        * 101: '{"a": 1e400, "b": -1E-400, "c": 123456789012345678901234567890123456789012}',
        "exponent": '{"a": 2e23, "b": 9.3e12}',
        "plain": '{"a": 0.1, "b": 12345678.5}',
    }
    data_dir = write_crawls(
        tmp_path,
        (1, 1, {slug: build_raw_page_body(record) for slug, record in records.items()}),
    )
    bundles = collect_sorted_rows(job(spark, data_dir), "slug", "bundle")
    actual = {slug: json.loads(text, parse_float=Decimal) for slug, text in bundles}
    assert actual == {
        slug: {"Products": [json.loads(text, parse_float=Decimal)]}
        for slug, text in records.items()
    }


def test_numeric_barcodes_are_formatted_as_plain_digits(spark, tmp_path):
    barcodes = {
        "9.3e12": "9300000000000",
        "[93E11, 1]": "9300000000000",
        "36.0": "36",
        '"9.3e12"': "9.3e12",
        "1.5": "1.5",
    }
    data_dir = write_crawls(
        tmp_path,
        (
            1,
            1,
            {
                "я"
                * 100: build_raw_page_body(
                    *(f'{{"Barcode": {code}}}' for code in barcodes)
                )
            },
        ),
    )
    expected = list(enumerate(f"wNone-{digits}" for digits in barcodes.values()))
    assert (
        collect_sorted_rows(jobs.canonical_catalog(spark, data_dir), "item_pos", "id")
        == expected
    )


def test_duplicate_paths_are_counted_once_per_record(spark, tmp_path):
    duplicate_path_body = page_body({"a.b": 1, "a": {"b": "2"}}, {"a": {"b": 3}}, {})
    data_dir = write_crawls(
        tmp_path, (1, 1, {"pet": page_body({})}), (25, 1, {"pet": duplicate_path_body})
    )
    assert collect_sorted_rows(jobs.infer_table_schemas(spark, data_dir)) == [
        ("bundled", "pet", "a.b", "string", True, 2, 4)
    ]
    assert collect_sorted_rows(
        jobs.schema_drift(spark, data_dir), "path", "new_kinds", "records"
    ) == [("a.b", "number,string", 2)]
    assert jobs.flatten_records(spark, data_dir).count() == 3
