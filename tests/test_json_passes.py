"""Tests that ingestion's JSON passes do minimal per-record work and match the results of full validation."""

from __future__ import annotations

import random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from aislemill.feeds import FEEDS
from aislemill.operators.evaluation import with_parsed_json
from aislemill.sinks.namespace import Namespace
from aislemill.sources import responses
from aislemill.sources.records import UNTYPED_RECORD_SCHEMA
from aislemill.storage import materialize
from tests.support.compare import collect_sorted_rows
from tests.support.crawls import page_body

parametrize_feeds = pytest.mark.parametrize("feed", FEEDS.values(), ids=FEEDS)

# Synthetic test data, as are all response bodies in this module and their corrupted variants.
VALUES = [
    *(
        "null",
        "true",
        "3",
        "3.0",
        "3.5",
        "30.0",
        "0.0",
        "1e2",
        "1e-2",
        "1e30",
        "1e999",
        "0." + "0" * 30 + "1",
    ),
    *(
        "9223372036854775807.0",
        "9223372036854775808",
        "999999999999999999.0",
        '"036"',
        '"1.5"',
        '"{text}"',
    ),
    *(
        "[]",
        "[null]",
        '["a"]',
        '["a",1]',
        "[[]]",
        "{}",
        '{"b":null}',
        '{"b":1e2}',
        '{"b":1e-2}',
        '{"b":{"c":"x"}}',
    ),
    *(
        '{"b: BIGINT, c":1}',
        '{"b":1,"c":1}',
        '{"B":"x","b":2,"é":3,"":4,"b.c":5}',
        '{"\uffff":1,"\U0001f600":2}',
    ),
]


def page(feed, records, total="7"):
    if feed.bundle_key:
        return f'{{"TotalRecordCount":{total},"Bundles":[{{"Products":null}},{{"Products":{records}}}]}}'
    return f'{{"pageProps":{{"searchResults":{{"noOfResults":{total},"results":{records}}}}}}}'


def captures(spark, bodies):
    page_statuses = [(1, 200), (0, 200), (2, 500), (None, 200)]
    rows = [
        (index, index, "pet", *page_status, body)
        for index, body in enumerate(bodies)
        for page_status in page_statuses
    ]
    schema = "response_id BIGINT, crawl_id BIGINT, slug STRING, page INT, status INT, body STRING"
    return spark.createDataFrame(rows, schema)


def parse_json_records(spark, grouped_texts):
    df = spark.createDataFrame(
        [(index, *row) for index, row in enumerate(grouped_texts)],
        ["id", "part", "text"],
    )
    return materialize(with_parsed_json(df, "text", "record").drop("text"))


def cast_to_open_record(records_df):
    return records_df.withColumn("record", F.col("record").cast(UNTYPED_RECORD_SCHEMA))


@parametrize_feeds
def test_valid_pages_are_summarized_without_a_full_parse(spark, monkeypatch, feed):
    with_document_spy = Mock(wraps=responses.with_document)
    monkeypatch.setattr(responses, "with_document", with_document_spy)
    valid_body = page(feed, '[{"_type":"PRODUCT"},\n{}]')
    malformed_body = page(feed, "[{]")
    summaries_df = responses.summarize_pages(
        captures(spark, [valid_body, malformed_body, valid_body])
        .where("page = 1")
        .coalesce(1),
        feed,
    )
    valid_summary = ("ok", 7, 2, 1 if feed.product_type else 2)
    actual = collect_sorted_rows(
        summaries_df, "crawl_id", "verdict", "total", "records", "products"
    )
    malformed_count = None if feed.bundle_key else 0
    assert actual == [
        (0, *valid_summary),
        (1, "bad_json", None, malformed_count, malformed_count),
        (2, *valid_summary),
    ]
    assert collect_sorted_rows(
        with_document_spy.call_args.args[0].where("body IS NOT NULL"), "body"
    ) == [(malformed_body,)]


@parametrize_feeds
def test_summaries_match_full_validation_on_edge_case_bodies(spark, feed):
    valid_body = page(
        feed,
        '[{"_type":"PRODUCT","a":[1.5,"x\\n"]},{"_type":"BANNER"},{"_\\u0074ype":"\\u0050RODUCT"}]',
    )
    values = [
        *VALUES,
        "NaN",
        "-NaN",
        "NaN.5",
        "Inf",
        "-Infinity ",
        "01",
        "1.",
        "'a'",
        '"\t"',
        '"\\ud800"',
        '"\\udc00"',
    ]
    values += [
        "0." + "1" * 1001,
        "1" * 1001,
        f'{{"{"k" * 50_001}":1}}',
        "[" * 1100 + "]" * 1100,
        '"NaN, Inf."',
        "\0",
    ]
    record_lists = [
        "null",
        "[]",
        "[null]",
        "[1]",
        "[[]]",
        "{}",
        '"x"',
        "[{},]",
        '[{"_type":1}]',
        '[],"results":[{}]',
    ]
    record_lists += [
        '[{"_type":"BANNER","_type":"PRODUCT"}]',
        '[{}],"Products":null',
        '[]},{"Layout":1',
        '[]},null,{"a":1',
    ]
    bodies = [
        None,
        "",
        "{}",
        "null",
        "<html>",
        f"[{valid_body}]",
        f"\ufeff{valid_body}",
        f" {valid_body}\n",
        valid_body.lower(),
    ]
    bodies += [
        valid_body + suffix
        for suffix in (
            valid_body,
            f",{valid_body}",
            ",{}",
            '],"a":[{}',
            ']} null {"a":[{}',
            "}",
            "\0}",
        )
    ]
    bodies += [page(feed, f'[{{"a":{value}}}]') for value in values] + [
        page(feed, records) for records in record_lists
    ]
    bodies += [page(feed, "[{}]", total) for total in (*VALUES, "-0", "-5", str(2**62))]
    rng = random.Random(0)
    for offset in range(len(valid_body)):
        bodies += [
            valid_body[:offset],
            valid_body[:offset]
            + rng.choice(['"', *"\\{}[],: 0", ""])
            + valid_body[offset + 1 :],
            valid_body,
        ]
    pages_df = captures(spark, bodies)
    summary_columns = [
        "crawl_id",
        "page",
        "verdict",
        "total",
        "page_count",
        "records",
        "products",
    ]
    expected_df = responses.check_responses(pages_df, feed).select(
        *summary_columns, responses.body_if_unusable()
    )
    actual_df = responses.summarize_pages(pages_df, feed, responses.body_if_unusable())
    assert set(collect_sorted_rows(actual_df, *summary_columns, "body")) == set(
        collect_sorted_rows(expected_df)
    )
