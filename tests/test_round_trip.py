"""Property-based test that arbitrary records round-trip through pagination and flattening without data loss."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislemill.feeds import BUNDLED_FEED
from aislemill.operators.flatten import explode_json_leaves
from aislemill.sources.records import UNTYPED_RECORD_SCHEMA, scan_records
from aislemill.sources.responses import get_final_pages, usable
from tests.support.captures import iter_leaf_fields
from tests.support.crawls import page_body

TEXTS = st.text(max_size=5)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(2**63), 2**64)
    | st.floats(0.001, 1e30)
    | TEXTS
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(TEXTS, children, max_size=3),
)
RECORDS = st.lists(st.dictionaries(TEXTS, VALUES, max_size=4), min_size=5, max_size=20)


def parse_json_as_doubles(text):
    """Return canonical JSON with all numbers as doubles, since Java formats some equal doubles with different digits."""
    return json.dumps(json.loads(text, parse_int=float), sort_keys=True)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(records=RECORDS, page_size=st.integers(1, 6), partitions=st.integers(1, 5))
def test_pagination_and_flattening_preserve_all_values(
    spark, records, page_size, partitions
):
    offsets = range(0, len(records), page_size)
    pages = [
        (page, page_body(*records[offset : offset + page_size]))
        for page, offset in enumerate(offsets, 1)
    ]
    responses_df = spark.createDataFrame(
        pages * 2, "page int, body string"
    ).repartition(partitions)
    responses_df = responses_df.selectExpr(
        "*", "page AS response_id", "1 AS crawl_id", "'pet' AS slug", "200 AS status"
    )

    records_df = scan_records(
        usable(get_final_pages(responses_df), BUNDLED_FEED),
        BUNDLED_FEED,
        UNTYPED_RECORD_SCHEMA,
    )
    record_index = F.expr(f"(page - 1) * {page_size} + item_pos AS number")
    expected = [
        {
            "number": position,
            "path": path,
            "value": parse_json_as_doubles(json.dumps(value)),
        }
        for position, record in enumerate(records)
        for path, value in iter_leaf_fields(record)
    ]
    leaves_df = explode_json_leaves(records_df, "record").select(
        record_index, "path", F.to_json("value").alias("value")
    )
    actual = [
        row | {"value": parse_json_as_doubles(row["value"])}
        for row in leaves_df.toArrow().to_pylist()
    ]
    assert len(actual) == len(expected) and all(
        actual.count(row) == expected.count(row) for row in expected
    )
