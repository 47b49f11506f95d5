"""Dump raw, unflattened bundles to JSON files per category, and load them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import BUNDLED_FEED
from aislemill.functions.paging import COUNT_PAGE
from aislemill.operators.evaluation import (
    WRAPPED_JSON_ROOT,
    spread,
    with_columns_evaluated_once,
    with_wrapped_json,
)
from aislemill.operators.groups import join_per_group
from aislemill.plans.crawl.requests import get_expected_pages, read_templates
from aislemill.plans.extract.products import RECORD_KEY
from aislemill.session import run_concurrently
from aislemill.sinks.json_folders import read_json_lines, write_json_folders
from aislemill.sinks.namespace import Namespace
from aislemill.sources.records import (
    BUNDLED_RECORD_SCHEMA,
    bundled_product_columns,
    scan_bundles,
)
from aislemill.sources.responses import (
    CATEGORY_KEY,
    REQUEST_KEY,
    get_final_pages,
    is_malformed,
    is_success,
    summarize_pages,
    body_if_unusable,
)
from aislemill.sources.tables import read_table
from aislemill.sources.templates import scan_templates
from aislemill.storage import materialize

BUNDLE_KEY = [*REQUEST_KEY, "bundle_pos"]


def write_dump(templates: DataFrame, responses: DataFrame, output: Namespace) -> str:
    """Dump the categories referenced by each store's templates and return the output directory.

    A failed or missing page is skipped, while a malformed page cancels its category's dump. The
    ``dump_problems`` table lists both, with missing pages as ranges, along with failed count
    requests that prevented a dump from starting.
    """
    summaries = materialize(
        summarize_pages(
            spread(responses), BUNDLED_FEED, "store_id", "status", body_if_unusable()
        )
    )
    template_keys = templates.select("store_id", "slug")
    count_responses = summaries.where(F.col("page") == COUNT_PAGE).join(
        template_keys, template_keys.columns, "left_semi"
    )
    expected_pages, final_pages = run_concurrently(
        output.spark,
        [
            lambda: materialize(
                get_expected_pages(
                    count_responses.select(*CATEGORY_KEY, "page_count"), summaries
                )
            ),
            lambda: get_final_pages(responses),
        ],
    )

    category_status = expected_pages.groupBy(*CATEGORY_KEY, "page_count").agg(
        F.bool_or(is_malformed()).alias("cancelled")
    )
    pages_to_dump = join_per_group(
        final_pages,
        category_status.where("NOT cancelled").drop("cancelled"),
        CATEGORY_KEY,
    )
    bundles = scan_bundles(
        pages_to_dump.where(is_success()).where("page <= page_count")
    ).select(*BUNDLE_KEY, "bundle")
    cancels_dump = (is_malformed() | (F.col("page") == COUNT_PAGE)).alias(
        "cancels_dump"
    )
    problems = expected_pages.where("verdict != 'ok'")
    problems = problems.select(
        *REQUEST_KEY,
        "last_page",
        "response_id",
        "status",
        "body",
        "verdict",
        cancels_dump,
    )
    dump_dir = f"{output.location}/bundles"
    run_concurrently(
        output.spark,
        [
            lambda: write_json_folders(bundles, dump_dir, embedded="bundle"),
            lambda: output.report("dump_problems", problems),
        ],
    )
    return dump_dir


def _dump_captures(
    spark: SparkSession, data_dir: str, output: Namespace, first: int | None = None
) -> str:
    templates = scan_templates(read_templates(spark, data_dir, output), first)
    return write_dump(templates, read_table(spark, data_dir, "bundled_pages"), output)


def _read_entries(spark: SparkSession, dump_dir: str, bundle_schema: str) -> DataFrame:
    """Read a dump and parse each line into a typed ``entry``, which is null for invalid JSON."""
    entry_schema = (
        f"STRUCT<crawl_id: BIGINT, page: INT, bundle_pos: INT, bundle: {bundle_schema}>"
    )
    lines = with_wrapped_json(read_json_lines(spark, dump_dir), "line", "document")
    return with_columns_evaluated_once(
        lines, entry=F.try_variant_get("document", WRAPPED_JSON_ROOT, entry_schema)
    )


def dump_bundles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first: int | None = None,
) -> DataFrame:
    """Write the raw bundles of the categories referenced by the templates, and read them back.

    For a trial run, ``first`` limits the number of templates per store.
    """
    dump_dir = _dump_captures(
        spark, data_dir, Namespace.for_job(spark, "dump", target), first
    )
    summary_schema = "STRUCT<Layout: STRING, Products: ARRAY<STRUCT<>>>"
    # The bundle is the last field of its line, and is returned exactly as it was written.
    raw_bundle = F.regexp_extract("line", r'(?s),"bundle":(.*)\}\z', 1)
    entries = _read_entries(spark, dump_dir, summary_schema).withColumn(
        "bundle", raw_bundle
    )
    return entries.selectExpr(
        "entry.crawl_id",
        "slug",
        "entry.page",
        "entry.bundle_pos",
        "entry.bundle.Layout AS layout",
        "zeroifnull(array_size(entry.bundle.Products)) AS products",
        "bundle",
    )


def load_dump(dump_dir: str, output: Namespace) -> DataFrame:
    """Load products from dump files into the ``products`` table and return per-category statistics.

    Malformed or incomplete lines are written to the ``unreadable_entries`` table.
    """
    spark = output.spark
    lines = _read_entries(
        spark, dump_dir, f"STRUCT<Products: ARRAY<{BUNDLED_RECORD_SCHEMA}>>"
    )
    required_fields = [
        "entry.crawl_id",
        "entry.page",
        "entry.bundle_pos",
        "entry.bundle",
    ]
    is_valid_sql = " AND ".join(f"{name} IS NOT NULL" for name in required_fields)
    lines = materialize(
        lines.selectExpr("slug", "entry.*", f"if({is_valid_sql}, NULL, line) AS line")
    )

    bundles = lines.where("line IS NULL")
    records = bundles.select(
        *BUNDLE_KEY, F.posexplode("bundle.Products").alias("item_pos", "record")
    )
    invalid_lines = lines.where("line IS NOT NULL").select("slug", "line")
    products, _ = run_concurrently(
        spark,
        [
            lambda: output.replace(
                "products", records.select(*RECORD_KEY, *bundled_product_columns())
            ),
            lambda: output.report("unreadable_entries", invalid_lines),
        ],
    )
    bundle_stats = bundles.groupBy(*CATEGORY_KEY).agg(
        F.expr("count(*) AS bundles"),
        F.expr(
            "count_if(zeroifnull(array_size(bundle.Products)) = 0) AS empty_bundles"
        ),
    )
    product_stats = products.groupBy(*CATEGORY_KEY).agg(
        F.count("*").alias("products"),
        F.count_distinct("stockcode").alias("stockcodes"),
        F.min("instore_price").alias("lowest_price"),
        F.max("instore_price").alias("highest_price"),
    )
    return bundle_stats.join(product_stats, CATEGORY_KEY, "left").fillna(
        0, ["products", "stockcodes"]
    )


def reload_bundle_dump(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the raw dump, reload its products from the files alone and return per-category statistics."""
    output = Namespace.for_job(spark, "dump", target)
    return load_dump(_dump_captures(spark, data_dir, output), output)
