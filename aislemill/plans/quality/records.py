"""Stale snapshot detection, column profiling, barcode validation and price outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.functions.barcodes import (
    classify_barcode,
    parse_gtin,
    gtin14,
    is_valid_gtin,
)
from aislemill.functions.prices import is_valid_price
from aislemill.operators.counting import count_distinct_ids
from aislemill.operators.evaluation import with_columns_evaluated_once
from aislemill.operators.flatten import nans_to_nulls
from aislemill.operators.groups import SkewAwareGroups, join_per_group
from aislemill.operators.ordered import OrderedGroups, highest, total
from aislemill.operators.ranks import LOWER_MEDIAN, value_at_rank, rank_distinct_values
from aislemill.sinks.namespace import Namespace
from aislemill.sources.listings import PRODUCT_KEY, read_all_listings, with_shelf_price
from aislemill.sources.tables import read_table
from aislemill.storage import materialize

PROFILED_COLUMNS = (
    "stockcode",
    "barcode",
    "name",
    "brand",
    "instore_price",
    "instore_was_price",
    "instore_has_cup_price",
    "instore_cup_string",
    "unit",
    "package_size",
)

# A price is an outlier if it differs from the product's median by more than this factor.
OUTLIER_FACTOR = 4


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category snapshots that a store's later runs did not refresh, and count the missed runs."""
    store_key = ["feed", "store_id"]
    snapshots = materialize(
        count_distinct_ids(
            read_all_listings(spark, data_dir),
            [*store_key, "slug", "run_at"],
            "record_id",
        )
    )
    latest_snapshots = snapshots.groupBy(*store_key, "slug").agg(
        F.max("run_at").alias("run_at"), F.max_by("ids", "run_at").alias("stale_rows")
    )
    runs = snapshots.select(*store_key, "run_at").distinct()
    runs = OrderedGroups.of(
        runs, SkewAwareGroups.measure(snapshots, store_key), ["run_at"]
    ).fold(after={"store_run_at": highest("run_at"), "missed_runs": total(F.lit(1))})
    return latest_snapshots.join(
        runs.rows.where("missed_runs > 0"), [*store_key, "run_at"]
    ).selectExpr(
        *store_key,
        "slug",
        "run_at AS last_run_at",
        "store_run_at",
        "missed_runs",
        "stale_rows",
    )


def _count_missing_values(records: DataFrame) -> DataFrame:
    """Count distinct records, nulls and blanks per category and column, shuffling flags instead of values."""
    dtypes = dict(records.dtypes)

    def build_blank_flag_sql(name: str) -> str:
        is_blank_sql = f"trim({name}) = ''" if dtypes[name] == "string" else "false"
        return f"CASE WHEN {name} IS NOT NULL THEN {is_blank_sql} END AS {name}"

    flags_df = records.selectExpr(
        "record_id", "slug", *map(build_blank_flag_sql, PROFILED_COLUMNS)
    )
    return (
        count_distinct_ids(flags_df, ["slug", *PROFILED_COLUMNS], "record_id")
        .unpivot(["slug", "ids"], list(PROFILED_COLUMNS), "column_name", "is_blank")
        .groupBy("slug", "column_name")
        .agg(
            F.expr("sum(ids) AS records"),
            F.expr("sum(if(is_blank IS NULL, ids, 0)) AS missing"),
            F.expr("sum(if(is_blank, ids, 0)) AS blank"),
        )
    )


def _count_distinct_values(records: DataFrame) -> DataFrame:
    """Compute cardinality and max string length per category and column. Duplicates affect neither."""
    dtypes = dict(records.dtypes)

    def build_value_struct_sql(name: str) -> str:
        """Build a struct with one field per type, to avoid casting numbers to strings."""
        values_by_type = {"string": "NULL", "double": "NULL", "bigint": "NULL"}
        values_by_type[dtypes[name] if dtypes[name] in values_by_type else "bigint"] = (
            name
        )
        cast_exprs = [
            f"cast({value} AS {dtype}) AS as_{dtype}"
            for dtype, value in values_by_type.items()
        ]
        return f"struct('{name}' AS column_name, {', '.join(cast_exprs)})"

    unpivoted_df = records.selectExpr(
        "slug",
        f"inline(array({', '.join(map(build_value_struct_sql, PROFILED_COLUMNS))}))",
    )
    has_value_sql = (
        "as_string IS NOT NULL OR as_double IS NOT NULL OR as_bigint IS NOT NULL"
    )
    return (
        unpivoted_df.distinct()
        .groupBy("slug", "column_name")
        .agg(
            F.expr(f"count_if({has_value_sql}) AS distinct_values"),
            F.expr("max(length(as_string)) AS max_length"),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank and distinct values of each bundled product column per category."""
    records = nans_to_nulls(read_table(spark, data_dir, "bundled_products"))
    return _count_missing_values(records).join(
        _count_distinct_values(records), ["slug", "column_name"]
    )


def barcode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every barcode in each product's history, and normalize valid ones to GTIN-14."""
    barcodes = (
        read_all_listings(spark, data_dir)
        .where("product_key IS NOT NULL")
        .groupBy(*PRODUCT_KEY, F.expr("coalesce(code, '') AS raw_code"))
        .agg(F.count_distinct("record_id").alias("records"))
    )
    return with_columns_evaluated_once(barcodes, gtin=parse_gtin("raw_code")).select(
        *PRODUCT_KEY,
        "raw_code",
        classify_barcode("raw_code", "gtin").alias("verdict"),
        F.when(is_valid_gtin("gtin"), gtin14("gtin")).alias("gtin14"),
        "records",
    )


def price_outliers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find bundled records whose price is invalid or far from the product's median.

    The full records are written to the ``suspect_prices`` table.
    """
    records = read_table(spark, data_dir, "bundled_products")
    records = records.where("stockcode IS NOT NULL AND NOT isnan(instore_price)")
    product_groups = SkewAwareGroups.measure(records, ["stockcode"])
    prices = product_groups.gather(
        with_shelf_price(records).select("stockcode", "record_id", "price")
    )
    medians = rank_distinct_values(prices.distinct(), product_groups, "price")
    medians = medians.agg(value_at_rank(LOWER_MEDIAN).alias("median_price"))
    price = F.col("instore_price")
    median = F.col("median_price")
    reason = (
        F.when(~is_valid_price(price), "impossible")
        .when(price > median * OUTLIER_FACTOR, "high")
        .when(price < median / OUTLIER_FACTOR, "low")
    )
    outliers = join_per_group(records, medians, ["stockcode"], "left").withColumn(
        "reason", reason
    )
    outliers = outliers.where("reason IS NOT NULL").dropDuplicates(["record_id"])
    saved_df = Namespace.for_job(spark, "quality", target).replace(
        "suspect_prices", outliers
    )
    return saved_df.select(
        "record_id", "store_id", "stockcode", "instore_price", "median_price", "reason"
    )
