"""Crawl quality checks: invalid responses, missing pages, pagination duplicates and failure bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import Feed, union_feeds
from aislemill.functions.paging import COUNT_PAGE
from aislemill.operators.evaluation import spread
from aislemill.operators.groups import SkewAwareGroups
from aislemill.operators.ordered import OrderedGroups, adjacent_value, total
from aislemill.plans.crawl.requests import expand_to_pages
from aislemill.sinks.namespace import Namespace
from aislemill.sources.categories import get_kept_categories
from aislemill.sources.responses import (
    CATEGORY_KEY,
    REQUEST_KEY,
    check_responses,
    final_attempts,
    is_product,
    record_lists,
    is_success,
    summarize_pages,
    throttled,
    body_if_unusable,
)
from aislemill.sources.tables import read_table
from aislemill.storage import materialize

MIN_BURST_LENGTH = 3

_FEED_CATEGORY_KEY = ["feed", *CATEGORY_KEY]
_FEED_REQUEST_KEY = ["feed", *REQUEST_KEY]


def _read_captures(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return spread(read_table(spark, data_dir, feed.pages_table))


def validate_responses(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate every captured response and flag the final attempt of each request.

    Responses whose ``verdict`` is not ``ok`` are written to the ``quarantine`` table with their bodies.
    """

    def validate_feed(feed: Feed) -> DataFrame:
        responses = check_responses(_read_captures(spark, data_dir, feed), feed)
        return responses.select(
            "response_id", *REQUEST_KEY, "status", "verdict", body_if_unusable()
        )

    validated = union_feeds(validate_feed)
    responses = materialize(
        validated.groupBy(*validated.columns).agg(F.count("*").alias("copies"))
    )
    output = Namespace.for_job(spark, "responses", target)
    output.report("quarantine", responses.where("verdict != 'ok'"))
    final_ids = responses.groupBy(*_FEED_REQUEST_KEY).agg(
        F.max("response_id").alias("response_id")
    )
    final_ids = final_ids.select("feed", "response_id", F.lit(True).alias("is_final"))
    flagged = responses.join(final_ids, ["feed", "response_id"], "left").fillna(
        False, "is_final"
    )
    return flagged.select(
        "feed", "response_id", *REQUEST_KEY, "copies", "is_final", "verdict"
    )


def _summarize_usable_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Summarize the valid count and page responses of both feeds in a single pass over the bodies."""
    summaries = union_feeds(
        lambda feed: summarize_pages(_read_captures(spark, data_dir, feed), feed)
    )
    summaries = materialize(summaries.where("verdict = 'ok'"))
    totals = summaries.where(F.col("page") == COUNT_PAGE).select(
        *_FEED_CATEGORY_KEY, "total", "page_count"
    )
    pages = summaries.where(F.col("page") > COUNT_PAGE)
    return totals, pages.selectExpr(
        *_FEED_REQUEST_KEY, "total AS stated_total", "records", "products"
    )


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each category's reported total with the pages and records actually received."""
    totals, pages = _summarize_usable_responses(spark, data_dir)
    # Include the count page so that a category with no other pages still has a row.
    expected_pages = expand_to_pages(totals, first=COUNT_PAGE)
    is_missing_sql = f"page > {COUNT_PAGE} AND records IS NULL"
    reconciled = (
        expected_pages.join(pages, _FEED_REQUEST_KEY, "full")
        .groupBy(*_FEED_CATEGORY_KEY)
        .agg(
            F.expr("max(total) AS total"),
            F.expr("cast(max(page_count) AS INT) AS expected_pages"),
            F.expr(
                f"sort_array(collect_list(page) FILTER (WHERE {is_missing_sql})) AS missing_pages"
            ),
            F.expr("count_if(total IS NULL) AS extra_pages"),
            F.expr(
                "zeroifnull(sum(records) FILTER (WHERE total IS NOT NULL)) AS records"
            ),
            F.expr("count_if(stated_total != total) > 0 AS total_moved"),
        )
    )
    is_complete = F.expr("size(missing_pages) = 0 AND records = total")
    return reconciled.where("total IS NOT NULL").withColumn("complete", is_complete)


def skipped_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kept categories that yielded no products, with the reason. Their old tables are retained."""
    category_lists = read_table(spark, data_dir, "category_lists")
    kept_categories = union_feeds(
        lambda feed: get_kept_categories(category_lists, feed).select(*CATEGORY_KEY)
    ).distinct()
    totals, pages = _summarize_usable_responses(spark, data_dir)
    first_pages = pages.groupBy(*_FEED_CATEGORY_KEY).agg(
        F.expr("min(page) AS first_page"),
        F.expr("min(page) FILTER (WHERE products > 0) AS first_with_products"),
    )
    reason_sql = """CASE
        WHEN total IS NULL THEN 'no_count'
        WHEN total <= 0 THEN 'empty'
        WHEN first_page <= page_count THEN 'no_products'
        ELSE 'pages_lost' END AS reason"""
    return (
        kept_categories.join(totals, _FEED_CATEGORY_KEY, "left")
        .join(first_pages, _FEED_CATEGORY_KEY, "left")
        .where("(first_with_products <= page_count) IS NOT TRUE")
        .selectExpr(*CATEGORY_KEY, "feed", "total", reason_sql)
    )


def paging_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate products per crawl and category, caused by results shifting during pagination."""

    def extract_product_keys(feed: Feed) -> DataFrame:
        key_field = f"record.{feed.product_key}"
        is_valid_product_sql = f"{is_product(feed, 'record._type')} AND schema_of_variant({key_field}) = 'BIGINT'"
        keys_sql = f"transform(flatten(array_compact(lists)), record -> if({is_valid_product_sql}, {key_field}::BIGINT, NULL))"
        pages = _read_captures(spark, data_dir, feed).where(F.col("page") > COUNT_PAGE)
        page_keys = (
            check_responses(pages, feed)
            .withColumn(
                "lists",
                record_lists(
                    feed, f"struct<_type: string, {feed.product_key}: variant>"
                ),
            )
            .selectExpr(
                *REQUEST_KEY,
                "response_id",
                f"if(verdict = 'ok', {keys_sql}, NULL) AS keys",
            )
        )
        return final_attempts(page_keys).select(
            *REQUEST_KEY, F.explode("keys").alias("product_key")
        )

    return (
        union_feeds(extract_product_keys)
        .where("product_key IS NOT NULL")
        .groupBy(*_FEED_CATEGORY_KEY, "product_key")
        .agg(
            F.count("*").alias("copies"),
            F.min("page").alias("first_page"),
            F.max("page").alias("last_page"),
        )
        .where("copies > 1")
    )


def failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive rejected or failed requests per feed and crawl."""
    responses = union_feeds(lambda feed: read_table(spark, data_dir, feed.pages_table))
    order_cols = ["fetched_at", "response_id"]
    responses = responses.select("feed", "crawl_id", *order_cols, "status")
    crawl_groups = SkewAwareGroups.measure(responses, ["feed", "crawl_id"])
    # Gaps and islands: all failures in a burst share the same running count of successes.
    ordered = OrderedGroups.of(
        crawl_groups.gather(responses).distinct(), crawl_groups, order_cols
    ).fold(
        before={"successes": total(F.when(is_success(), 1))},
        after={"next_response": adjacent_value("response_id")},
    )
    bursts = (
        ordered.rows.where(~is_success())
        .groupBy(*crawl_groups.keys, "successes")
        .agg(
            F.min_by("response_id", F.struct(*order_cols)).alias("first_response_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_if(throttled()).alias("throttled"),
            F.expr("count(next_response) = count(*) AS recovered"),
        )
    )
    metric_cols = ["started_at", "ended_at", "failures", "throttled", "recovered"]
    long_bursts = bursts.where(F.col("failures") >= MIN_BURST_LENGTH)
    return long_bursts.select("feed", "first_response_id", "crawl_id", *metric_cols)
