"""Tests for column expressions, using literal cases and Python's string methods as a reference."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislemill.functions.barcodes import classify_barcode, parse_gtin
from aislemill.functions.naming import (
    abbreviate,
    abbreviate_name,
    category_name,
    slug_from_url,
)
from aislemill.functions.paging import page_count
from aislemill.functions.text import capitalize_words
from aislemill.functions.times import offer_week_of, week_of
from aislemill.operators.evaluation import with_parsed_json
from aislemill.sources.quantities import with_pack_size, with_unit_price

LATIN_TEXTS = st.lists(
    st.text("abzABZéÉñ09 -'&\t ", max_size=12), min_size=1, max_size=40
)


def evaluate_expression(spark, expression, values, data_type="string"):
    """Evaluate an expression over the ``value`` column and return a dict of input to result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", expression).collect())


@settings(max_examples=8, deadline=None, database=None)
@given(texts=LATIN_TEXTS)
def test_capitalization_matches_python(spark, texts):
    expected_names = {
        text: text.title().translate({ord("-"): None, ord(" "): None}) for text in texts
    }
    expected_brands = {
        text: " ".join(map(str.capitalize, text.split())) for text in texts
    }
    assert evaluate_expression(spark, category_name("value"), texts) == expected_names
    assert (
        evaluate_expression(spark, capitalize_words("value"), texts) == expected_brands
    )


def test_abbreviations_apply_in_order_and_preserve_case(spark):
    expected = {
        "AdditionalAttributes.MaximumSize": "AddAttrMaxSz",
        "ThirdPartyProductInfo.ThirdPartyVendor_Id": "ThirdPartyProductVendorId",
        "ChildrensClothingSize": "ChildClothSz",
        "DisplayColourOption": "DispColOpt",
        "MinimumValuePosition": "MinValPos",
        "size": "size",
    }
    assert evaluate_expression(spark, abbreviate("value"), expected) == expected
    assert {path: abbreviate_name(path) for path in expected} == expected


def test_slug_is_the_text_after_the_last_slash(spark):
    expected = {"/shop/browse/pet": "pet", "pet": "pet", "/pet/": "", None: None}
    assert evaluate_expression(spark, slug_from_url("value"), expected) == expected


def test_page_count_rounds_up_and_is_never_negative(spark):
    expected = {-30: 0, 0: 0, 1: 1, 24: 1, 25: 2, 49: 3, None: 0}
    assert (
        evaluate_expression(spark, page_count(F.col("value"), 24), expected, "bigint")
        == expected
    )


def test_equivalent_pack_sizes_normalize_to_identical_values(spark):
    expected = {
        "1.1kg": (1100.0, "g"),
        "1100 G": (1100.0, "g"),
        "3x0.1L": (300.0, "ml"),
        "Each": (1.0, "ea"),
        "2xeach": (None, None),
        "5g\n": (None, None),
    }
    sizes_df = with_pack_size(spark.createDataFrame(list(expected), "string"), "value")
    assert (
        dict(sizes_df.select("value", F.struct("amount", "measure")).collect())
        == expected
    )


def test_unit_prices_are_normalized_to_base_units(spark):
    expected = {
        "$1.25 / 100G": (12.5, "kg"),
        "$1,200 / 3ea": (400.0, "ea"),
        "$0.07/100mL": (0.7, "l"),
        "$2 / 0L": (None, None),
        "$2 per sheet": (None, None),
    }
    prices_df = with_unit_price(
        spark.createDataFrame(list(expected), "string"), "value"
    )
    assert (
        dict(prices_df.select("value", F.struct("unit_price", "base_unit")).collect())
        == expected
    )


def test_barcode_classification(spark):
    expected = {
        "4006381333931": "valid",
        "0400 6381333931": "valid",
        "96385074": "valid",
        "4006381333932": "bad_check",
        "00000000": "placeholder",
        "4006381333931\n": "malformed",
        "123456789": "malformed",
        "  ": "missing",
        None: "missing",
    }
    barcodes_df = spark.createDataFrame([(code,) for code in expected], "code string")
    classified_df = barcodes_df.withColumn("number", parse_gtin("code")).select(
        "code", classify_barcode("code", "number")
    )
    assert dict(classified_df.collect()) == expected


@pytest.mark.parametrize(
    ("start_of", "expected"),
    [
        (
            week_of,
            {
                "2026-03-08 23:59:59": date(2026, 3, 2),
                "2026-03-09 00:00:00": date(2026, 3, 9),
            },
        ),
        (
            offer_week_of,
            {"2026-03-10 23:59:59": date(2026, 3, 4), "2026-03-11": date(2026, 3, 11)},
        ),
    ],
)
def test_weeks_start_at_midnight_utc(spark, start_of, expected):
    assert (
        evaluate_expression(
            spark, start_of(F.col("value").cast("timestamp_ntz")), expected
        )
        == expected
    )


def test_json_parsing_requires_exactly_one_complete_value(spark):
    # The malformed JSON strings are synthetic test data.
    invalid = [
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "{}]",
        "1,2",
        "1,0]",
        "{'a': 1}",
        "NaN",
        "[1,]",
        None,
    ]
    expected = {
        ' {"a": 1, "a": 2}\n': '{"a":2}',
        "null": "null",
        '"]"': '"]"',
        **dict.fromkeys(invalid),
    }
    texts_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(
            with_parsed_json(texts_df, "text", "value")
            .select("text", F.to_json("value"))
            .collect()
        )
        == expected
    )
