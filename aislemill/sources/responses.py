"""Captured product API responses: deduplication to the latest attempt, parsing and validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislemill.feeds import Feed
from aislemill.functions.json_values import get_strict_integer
from aislemill.functions.paging import COUNT_PAGE, page_count
from aislemill.operators.evaluation import (
    WRAPPED_JSON_ROOT,
    lacks_splits,
    with_columns_evaluated_once,
    with_wrapped_json,
)
from aislemill.operators.groups import fits_broadcast
from aislemill.operators.latest import get_latest_records
from aislemill.sources.outlines import page_outline
from aislemill.storage import materialize

CATEGORY_KEY = ["crawl_id", "slug"]
REQUEST_KEY = [*CATEGORY_KEY, "page"]

_IS_SUCCESS_SQL = "(status <=> 200)"


def is_success() -> Column:
    """Return whether the response has HTTP status 200, the only one that yields data. Never null."""
    return F.expr(_IS_SUCCESS_SQL)


def throttled() -> Column:
    """Return whether the request was rate limited (HTTP 429). Never null."""
    return F.expr("status <=> 429")


def final_attempts(responses: DataFrame) -> DataFrame:
    """Deduplicate to the attempt with the highest response_id per request, regardless of status."""
    return get_latest_records(responses, REQUEST_KEY, ["response_id"])


def with_document(responses: DataFrame) -> DataFrame:
    """Add ``document``, the parsed body of each successful response that contains valid JSON."""
    return with_wrapped_json(
        responses, f"if({_IS_SUCCESS_SQL}, body, NULL)", "document"
    )


def document_path(path: str) -> str:
    """Convert a dotted ``path`` in the response body to a variant path in ``document``."""
    return f"{WRAPPED_JSON_ROOT}.{path}"


def verdict(is_valid_shape_sql: str) -> Column:
    """Classify a response as bad_status, bad_json, bad_shape or ok, in that order of precedence.

    ``is_valid_shape_sql`` is the SQL predicate that validates the document's structure.
    """
    return F.expr(f"""CASE
        WHEN NOT {_IS_SUCCESS_SQL} THEN 'bad_status'
        WHEN document IS NULL THEN 'bad_json'
        WHEN {is_valid_shape_sql} THEN 'ok'
        ELSE 'bad_shape' END""")


def is_malformed() -> Column:
    """Return whether ``verdict`` marks a malformed body. Unlike a failed request, this is never silently skipped."""
    return F.expr("verdict IN ('bad_json', 'bad_shape')")


def record_lists(feed: Feed, record_type: str) -> Column:
    """Extract a document's records as ``record_type``, one array per bundle.

    A feed without bundles yields a single array. Values of the wrong type become null.
    """
    path = document_path(feed.items_path)
    array_type = f"array<{record_type}>"
    if feed.bundle_key is None:
        return F.array(F.try_variant_get("document", path, array_type))
    bundles_type = f"array<struct<`{feed.bundle_key}`: {array_type}>>"
    return F.try_variant_get("document", path, bundles_type).getField(feed.bundle_key)


def is_product(feed: Feed, record_type: str) -> str:
    """Build the SQL predicate that separates products from ads, given the SQL for a record's ``_type``."""
    return (
        "true"
        if feed.product_type is None
        else f"{record_type} = '{feed.product_type}'"
    )


def check_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate each response once, adding the columns that downstream steps need.

    Adds ``document``; ``verdict``; ``total``, the integer total reported in the body; ``page_count``,
    the number of pages for that total; and the ``records`` and ``products`` counts for the page.
    """
    parsed_df = with_columns_evaluated_once(
        with_document(responses),
        total=get_strict_integer("document", document_path(feed.total_path)),
        _lists=F.when(
            F.expr(f"page != {COUNT_PAGE}"), record_lists(feed, "struct<_type: string>")
        ),
    )
    path_sql = f"'{document_path(feed.items_path)}'"
    if feed.bundle_key:
        path_sql += f" || '[' || position || '].{feed.bundle_key}'"
    # A null array is valid only if it is an explicit JSON null, not if its key is missing.
    has_valid_records_sql = f"""forall(
        transform(_lists, (list, position) -> coalesce(
            forall(list, record -> record IS NOT NULL),
            is_variant_null(try_variant_get(document, {path_sql})))),
        sound -> sound)"""
    records_sql = "flatten(array_compact(_lists))"
    products_sql = (
        f"filter({records_sql}, record -> {is_product(feed, 'record._type')})"
    )
    derived_cols = {
        "verdict": verdict(
            f"if(page = {COUNT_PAGE}, total IS NOT NULL, {has_valid_records_sql})"
        ),
        "page_count": page_count(F.col("total"), feed.page_size),
        "records": F.expr(f"array_size({records_sql})"),
        "products": F.expr(f"array_size({products_sql})"),
    }
    return parsed_df.withColumns(derived_cols).drop("_lists")


def summarize_pages(
    responses: DataFrame, feed: Feed, *extra_cols: Column | str
) -> DataFrame:
    """Return each request's latest attempt, projected to its verdict and counts before the shuffle.

    The values match those of :func:`check_responses`, which only has to parse bodies without an outline.
    All other bodies are known to be valid, and are set to null before ``extra_cols`` is evaluated.
    """
    success_body = F.when(is_success() & F.isnotnull("page"), F.col("body"))
    outlined_df = with_columns_evaluated_once(
        responses, _outline=page_outline(success_body, feed)
    )
    outline = F.col("_outline")
    has_records = F.col("page") != COUNT_PAGE
    checked_df = check_responses(
        outlined_df.withColumn("body", F.when(outline.isNull(), F.col("body"))), feed
    )
    outline_cols = {
        "verdict": F.lit("ok"),
        "total": outline["total"],
        "page_count": page_count(outline["total"], feed.page_size),
        "records": F.when(has_records, outline["records"]),
        "products": F.when(has_records, outline["products"]),
    }
    summary_cols = [
        F.when(outline.isNull(), F.col(name)).otherwise(col).alias(name)
        for name, col in outline_cols.items()
    ]
    return final_attempts(
        checked_df.select(*REQUEST_KEY, "response_id", *summary_cols, *extra_cols)
    )


def get_final_pages(responses: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest attempt for each page numbered 1 or higher, with its status, body and ``extra_cols``.

    Most pages are captured once, so their bodies need no shuffle. Duplicates are found from the key
    columns alone. If the duplicate key hashes fit in a broadcast, only those rows and any hash collisions
    go through the aggregation. A small input is aggregated in full to distribute it across all cores.
    """
    pages = responses.where(F.col("page") > COUNT_PAGE)
    pages = pages.select(*REQUEST_KEY, "response_id", "status", "body", *extra_cols)
    if lacks_splits(pages):
        return final_attempts(pages)
    key_hash = F.xxhash64(*REQUEST_KEY)
    duplicate_keys = materialize(
        pages.groupBy(key_hash.alias("_key")).count().where("count > 1").drop("count")
    )
    if not fits_broadcast(duplicate_keys):
        return final_attempts(pages)
    join_args = F.broadcast(duplicate_keys), key_hash == F.col("_key")
    unique_pages = pages.join(*join_args, "left_anti")
    return unique_pages.unionByName(final_attempts(pages.join(*join_args, "left_semi")))


def usable(pages: DataFrame, feed: Feed) -> DataFrame:
    """Filter to the pages whose verdict is ok and add their parsed ``document``."""
    return (
        check_responses(pages, feed)
        .where("verdict = 'ok'")
        .select(*pages.columns, "document")
    )


def body_if_unusable() -> Column:
    """Return the body of a response that failed validation, for later inspection; otherwise null."""
    return F.expr("CASE WHEN verdict != 'ok' THEN body END AS body")
