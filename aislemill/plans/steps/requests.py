"""Steps that build page requests from categories and request templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import BUNDLED_FEED, RESULTS_FEED, Feed, union_feeds
from aislemill.functions import paging
from aislemill.functions.json_values import to_compact_json
from aislemill.plans.crawl.requests import (
    get_reported_totals,
    add_request_columns,
    expand_to_pages,
)
from aislemill.sources.categories import get_kept_categories
from aislemill.sources.responses import CATEGORY_KEY, REQUEST_KEY
from aislemill.sources.tables import read_table
from aislemill.sources.templates import scan_templates

_TEMPLATE_KEY = ["store_id", "template_pos"]


def _build_count_requests(
    spark: SparkSession, data_dir: str, feed: Feed, output_col: str
) -> DataFrame:
    categories = get_kept_categories(
        read_table(spark, data_dir, "category_lists"), feed
    )
    requests = add_request_columns(
        categories.withColumn("page", F.lit(paging.COUNT_PAGE)), feed
    )
    return requests.select("crawl_id", "category_pos", "slug", output_col)


def post_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the POST body of the initial count request for each kept category in the bundled feed."""
    return _build_count_requests(spark, data_dir, BUNDLED_FEED, "payload")


def page_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL of the initial count request for each kept category in the results feed."""
    return _build_count_requests(spark, data_dir, RESULTS_FEED, "url")


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total reported by each usable count response, and the number of pages it requires."""

    def read_totals(feed: Feed) -> DataFrame:
        return get_reported_totals(read_table(spark, data_dir, feed.pages_table), feed)

    return union_feeds(read_totals).select("feed", *CATEGORY_KEY, "total", "page_count")


def expand_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each reported total into one row per page."""
    return expand_to_pages(page_count(spark, data_dir)).select("feed", *REQUEST_KEY)


def _read_request_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_templates(read_table(spark, data_dir, "request_templates"))


def scan_request_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request body in the parseable template files as compact JSON."""
    return _read_request_templates(spark, data_dir).select(
        *_TEMPLATE_KEY, to_compact_json("template").alias("payload")
    )


def slug_from_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category slug from each template's URL, or null if the URL is missing or not a string."""
    return _read_request_templates(spark, data_dir).select(*_TEMPLATE_KEY, "slug")


def set_page_number(spark: SparkSession, data_dir: str, page: int = 1) -> DataFrame:
    """Return every template object with its page number set to ``page``."""
    payload = paging.set_page_number("template", F.lit(page)).alias("payload")
    return _read_request_templates(spark, data_dir).select(*_TEMPLATE_KEY, payload)
