"""Schema discovery for raw records: flattening, type inference, column naming and schema drift."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislemill.feeds import BUNDLED_FEED, Feed, union_feeds
from aislemill.functions.json_parsing import whole_text
from aislemill.functions.naming import MAX_IDENTIFIER_BYTES, abbreviate
from aislemill.operators.columns import (
    discover_fields,
    fields_to_columns,
    infer_types,
    may_repeat_paths,
    name_columns,
    summarize_paths,
)
from aislemill.operators.evaluation import with_columns_evaluated_once
from aislemill.operators.flatten import explode_json_leaves, quoted
from aislemill.plans.extract.products import RECORD_KEY
from aislemill.sinks.namespace import Namespace
from aislemill.sources.records import UNTYPED_RECORD_SCHEMA, scan_records
from aislemill.sources.responses import get_final_pages, usable
from aislemill.sources.tables import read_table
from aislemill.storage import materialize

# Fields that hold codes. They are stored as strings even if all observed values are numeric.
CODE_FIELDS = ("Barcode", "SupplyLimit", "AdditionalAttributes.ChildrensClothingSize")

# Fields with known schema drift, as (output column name, JSON path, data type).
DRIFTING_FIELDS = (
    ("display_position", "DisplayPosition", "bigint"),
    ("minimum_order_value", "Delivery.MinimumOrderValue", "bigint"),
    ("stars", "AdditionalAttributes.Nutrition.Stars", "double"),
    ("supply_limit", "SupplyLimit", "string"),
    ("clothing_size", "AdditionalAttributes.ChildrensClothingSize", "string"),
)


def _read_untyped_records(
    spark: SparkSession, data_dir: str, feed: Feed, *extra_cols: str
) -> DataFrame:
    pages = get_final_pages(read_table(spark, data_dir, feed.pages_table), *extra_cols)
    return scan_records(usable(pages, feed), feed, UNTYPED_RECORD_SCHEMA)


def _read_records_with_identity(
    spark: SparkSession, data_dir: str, feed: Feed, *extra_cols: str
) -> DataFrame:
    """Read untyped records, adding an ``identity`` to those that may contain duplicate paths."""
    pages = usable(
        get_final_pages(read_table(spark, data_dir, feed.pages_table), *extra_cols),
        feed,
    )
    records = scan_records(
        with_columns_evaluated_once(pages, ambiguous=may_repeat_paths("body")),
        feed,
        UNTYPED_RECORD_SCHEMA,
    )
    identity_sql = "if(ambiguous, concat_ws('/', response_id, bundle_pos, item_pos), NULL) AS identity"
    return records.selectExpr("slug", *extra_cols, identity_sql, "record")


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten bundled records to one row per leaf value and dotted path, without a fixed schema."""
    records = _read_untyped_records(spark, data_dir, BUNDLED_FEED).select(
        *RECORD_KEY, "record"
    )
    return (
        explode_json_leaves(records, "record")
        .selectExpr(
            *RECORD_KEY,
            "path",
            "kind",
            "CASE WHEN kind IN ('string', 'boolean') THEN cast(value AS STRING) END AS text_value",
            "CASE WHEN kind = 'number' THEN cast(value AS DOUBLE) END AS number_value",
            "CASE WHEN kind = 'array' THEN size(cast(value AS ARRAY<VARIANT>)) END AS array_length",
            "CASE WHEN kind = 'array' THEN to_json(value) END AS array_json",
        )
        .withColumn(
            "array_json",
            F.when(F.col("kind") == "array", whole_text(F.col("array_json"))),
        )
    )


def infer_table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each category table's columns, with their types and the number of records populating them."""
    records = union_feeds(
        lambda feed: _read_records_with_identity(spark, data_dir, feed)
    )
    leaves = explode_json_leaves(records, "record", mark_records=True)
    # Each category has one row per column here, and its null-path row holds the record count.
    record_count = F.expr("max(if(path IS NULL, filled, NULL))").over(
        Window.partitionBy("feed", "slug")
    )
    column_stats = infer_types(leaves, ["feed", "slug"], F.col("identity")).withColumn(
        "records", record_count
    )
    return column_stats.where("path IS NOT NULL")


def abbreviate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abbreviate each bundled category's column names, flagging collisions and names still too long."""
    records = _read_untyped_records(spark, data_dir, BUNDLED_FEED).select(
        "slug", "record"
    )
    paths = explode_json_leaves(records, "record").select("slug", "path").distinct()
    name_count = F.count("*").over(Window.partitionBy("slug", F.lower("short_name")))
    return paths.withColumn("short_name", abbreviate("path")).withColumns(
        {
            "collides": name_count > 1,
            "too_long": F.octet_length("short_name") > MAX_IDENTIFIER_BYTES,
        }
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields that were added, removed or changed type since a feed's previous crawl date."""

    def read_daily_records(feed: Feed) -> DataFrame:
        records = _read_records_with_identity(spark, data_dir, feed, "fetched_at")
        return records.selectExpr("to_date(fetched_at) AS day", "identity", "record")

    key_cols = ["feed", "day", "path"]
    leaves = explode_json_leaves(
        union_feeds(read_daily_records), "record", mark_records=True
    )
    fields = summarize_paths(leaves, ["feed", "day"], F.col("identity"))
    fields = materialize(
        fields.selectExpr(
            *key_cols, "array_join(kinds, ',') AS kinds", "filled AS records"
        )
    )
    # There is one null-path row for each day that has records.
    feed_window = Window.partitionBy("feed").orderBy("day")
    days = fields.where("path IS NULL").select(
        "feed", "day", F.lag("day").over(feed_window).alias("previous_day")
    )
    days = days.where("previous_day IS NOT NULL")
    fields = fields.where("path IS NOT NULL")
    old_fields = fields.selectExpr(
        "feed", "day AS previous_day", "path", "kinds AS old_kinds"
    )
    new_fields = fields.withColumnRenamed("kinds", "new_kinds").join(
        days, ["feed", "day"], "left_semi"
    )
    change_type_sql = """CASE
        WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'removed' ELSE 'retyped'
        END AS change"""
    return (
        new_fields.join(
            old_fields.join(days, ["feed", "previous_day"]), key_cols, "full"
        )
        .where("old_kinds IS DISTINCT FROM new_kinds")
        .selectExpr(
            *key_cols,
            change_type_sql,
            "old_kinds",
            "new_kinds",
            "zeroifnull(records) AS records",
        )
    )


def union_drifting_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Union all bundled records into the table ``products``, with a column for every populated field.

    Columns are named by their dotted paths. Returns the columns with known schema drift.
    """
    pages = usable(
        get_final_pages(read_table(spark, data_dir, "bundled_pages")), BUNDLED_FEED
    )
    discovered_fields = discover_fields(
        scan_records(pages, BUNDLED_FEED, UNTYPED_RECORD_SCHEMA), "record"
    )
    fields = [
        replace(field, column_type="string") if field.path in CODE_FIELDS else field
        for field in discovered_fields
    ]
    column_names = name_columns(fields, reserved=RECORD_KEY)
    wide_df = fields_to_columns(
        scan_records(pages, BUNDLED_FEED), "record", RECORD_KEY, fields, column_names
    )
    saved_df = Namespace.for_job(spark, "stacked", target).replace("products", wide_df)
    column_by_path = {
        field.path: quoted(column_names[field.address]) for field in fields
    }
    drift_exprs = [
        f"try_cast({column_by_path.get(path, 'NULL')} AS {data_type}) AS {name}"
        for name, path, data_type in DRIFTING_FIELDS
    ]
    return saved_df.selectExpr(*RECORD_KEY, *drift_exprs)
