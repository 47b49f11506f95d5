"""Plan a crawl's requests from its categories and their reported totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import BUNDLED_FEED, RESULTS_FEED, STORE_PLACEHOLDER, Feed
from aislemill.functions.json_values import get_as_text, set_json_field
from aislemill.functions.paging import (
    COUNT_PAGE,
    build_page_url,
    build_post_payload,
    set_page_number,
)
from aislemill.operators.evaluation import (
    prevent_broadcast,
    spread,
    with_columns_evaluated_once,
)
from aislemill.operators.groups import SkewAwareGroups
from aislemill.operators.ordered import OrderedGroups, adjacent_value
from aislemill.operators.ranges import expand_range
from aislemill.sinks.namespace import Namespace
from aislemill.sources.categories import get_kept_categories
from aislemill.sources.responses import (
    CATEGORY_KEY,
    REQUEST_KEY,
    check_responses,
    final_attempts,
)
from aislemill.sources.tables import read_table
from aislemill.sources.templates import scan_templates, find_unreadable_files


def get_reported_totals(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the ``total`` and ``page_count`` of each category whose final count attempt succeeded."""
    count_responses = check_responses(
        spread(responses.where(F.col("page") == COUNT_PAGE)), feed
    )
    value_cols = ["store_id", "total", "page_count"]
    final_counts = final_attempts(
        count_responses.select(*REQUEST_KEY, "response_id", *value_cols)
    )
    return final_counts.where("total IS NOT NULL").select(*CATEGORY_KEY, *value_cols)


def expand_to_pages(categories: DataFrame, first: int = 1) -> DataFrame:
    """Explode each category into one row per ``page``, from ``first`` to its ``page_count``."""
    last_page = F.zeroifnull("page_count")
    pages = expand_range(categories, CATEGORY_KEY, F.lit(first), last_page, "page")
    return pages.withColumn("page", F.col("page").cast("int"))


def get_expected_pages(categories: DataFrame, captured_pages: DataFrame) -> DataFrame:
    """Return the captured pages from 0 to each category's ``page_count``, plus any gaps in that range.

    Each gap is a single row with the verdict ``missing``, spanning ``page`` to ``last_page``. The
    cost therefore scales with the pages received, regardless of the total a feed reports.

    Args:
        categories: One row per crawl and slug. Scanned twice.
        captured_pages: One row per request, with its ``verdict``. Scanned several times.
    """
    groups = SkewAwareGroups.measure(captured_pages, CATEGORY_KEY)
    received_pages = groups.join(captured_pages.drop("page_count"), categories)
    received_pages = received_pages.where(
        f"page BETWEEN {COUNT_PAGE} AND zeroifnull(page_count)"
    )
    category_cols = categories.columns
    end_sentinels = categories.selectExpr("*", "zeroifnull(page_count) + 1 AS page")
    ordered = OrderedGroups.of(
        received_pages.select(*category_cols, "page").union(end_sentinels),
        groups,
        ["page"],
    )
    gaps = ordered.fold(before={"previous": adjacent_value("page")}).rows.selectExpr(
        *category_cols,
        f"int(coalesce(previous + 1, {COUNT_PAGE})) AS page",
        "page - 1 AS last_page",
        "'missing' AS verdict",
    )
    received_pages = received_pages.withColumn("last_page", F.col("page").cast("long"))
    return received_pages.unionByName(
        gaps.where("page <= last_page"), allowMissingColumns=True
    )


def format_store_url(url_template: str) -> Column:
    """Replace the ``{store_id}`` placeholder in ``url_template`` with each row's ``store_id``."""
    return F.replace(
        F.lit(url_template), F.lit(STORE_PLACEHOLDER), F.col("store_id").cast("string")
    )


def add_request_columns(pages: DataFrame, feed: Feed) -> DataFrame:
    """Add the ``method``, ``url`` and ``payload`` needed to request each page of a category."""
    slug, page = F.col("slug"), F.col("page")
    if feed.method == "POST":
        url = format_store_url(feed.product_url)
        payload = build_post_payload(
            F.col("node_id"), slug, F.col("label"), page, feed.page_size
        )
    else:
        url = build_page_url(format_store_url(feed.product_url), slug, page)
        payload = F.lit(None).cast("string")
    return pages.withColumns(
        {"method": F.lit(feed.method), "url": url, "payload": payload}
    )


def plan_requests(
    category_lists: DataFrame, responses: DataFrame, feed: Feed
) -> DataFrame:
    """Plan a count request for each kept category, plus its page requests once its total is known."""
    totals = get_reported_totals(responses, feed).select(*CATEGORY_KEY, "page_count")
    categories = get_kept_categories(category_lists, feed).join(
        totals, CATEGORY_KEY, "left"
    )
    return add_request_columns(expand_to_pages(categories, first=COUNT_PAGE), feed)


def plan_requests_from_captures(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    """Run :func:`plan_requests` on the captures in ``data_dir``."""
    category_lists = read_table(spark, data_dir, "category_lists")
    return plan_requests(
        category_lists, read_table(spark, data_dir, feed.pages_table), feed
    )


def plan_bundled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POST body of every count and page request in the bundled feed's crawls."""
    plan = plan_requests_from_captures(spark, data_dir, BUNDLED_FEED)
    return plan.select("crawl_id", "category_pos", "page", "slug", "payload")


def plan_results_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GET URL of every count and page request in the results feed's crawls."""
    page_count_sql = "cast(zeroifnull(page_count) AS INT) AS page_count"
    plan = plan_requests_from_captures(spark, data_dir, RESULTS_FEED)
    return plan.selectExpr(
        "crawl_id", "category_pos", "page", "slug", page_count_sql, "url"
    )


def plan_template_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build page requests from each store's templates, changing only the page number."""
    templates = scan_templates(read_table(spark, data_dir, "request_templates"))
    payload_fields = set_json_field(
        "template", "pageNumber", F.lit(None).cast("variant")
    )
    templates = with_columns_evaluated_once(
        templates.where("slug IS NOT NULL"), key_count=F.size(payload_fields)
    )
    totals = get_reported_totals(
        read_table(spark, data_dir, "bundled_pages"), BUNDLED_FEED
    )
    pages = expand_to_pages(
        totals.join(prevent_broadcast(templates), ["store_id", "slug"])
    )
    payload = set_page_number("template", F.col("page")).alias("payload")
    return pages.select(
        "crawl_id", "store_id", "template_pos", "page", "slug", "key_count", payload
    )


def read_templates(spark: SparkSession, data_dir: str, output: Namespace) -> DataFrame:
    """Read the template files, reporting any that are not JSON arrays in ``unreadable_templates``."""
    template_files = read_table(spark, data_dir, "request_templates")
    output.report("unreadable_templates", find_unreadable_files(template_files))
    return template_files


def limit_templates(
    spark: SparkSession, data_dir: str, target: str | None = None, first: int = 1
) -> DataFrame:
    """Return the ``first`` templates of each store's file for a trial run, with its total template count."""
    template_files = read_templates(
        spark, data_dir, Namespace.for_job(spark, "templates", target)
    )
    category_id = get_as_text("template", "$.categoryId").alias("category_id")
    selected_templates = scan_templates(template_files, first)
    return selected_templates.select(
        "store_id", "template_pos", "templates", category_id, "slug"
    )
