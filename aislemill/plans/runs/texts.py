"""Error causes, extraction times and loaded row counts parsed from the stored log text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.functions.naming import table_name
from aislemill.functions.times import seconds_between
from aislemill.operators.counting import count_distinct_ids
from aislemill.operators.evaluation import spread, with_columns_evaluated_once
from aislemill.sinks.run_log import ERROR, LOG_KEY
from aislemill.sources.listings import read_all_listings
from aislemill.sources.run_history import (
    RUN_KEY,
    entry_headline,
    entry_level,
    entry_message,
    entry_time,
    scan_entries,
)
from aislemill.sources.tables import read_table

# Patterns for the messages logged on page extraction and on a successful load.
_PAGE_MESSAGE_PATTERN = (
    r"(?s)\AExtracting page \[[0-9]+ / [0-9]+\] of category \[[0-9]+:(.*)\]\z"
)
_LOAD_MESSAGE_PATTERN = (
    r"(?s)\ASuccessful write to table: (.*), rows inserted/updated: ([0-9]+)\z"
)


def _read_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_entries(
        spread(read_table(spark, data_dir, "run_logs").where("run_log != ''"))
    )


def _read_matching_log_entries(
    spark: SparkSession, data_dir: str, pattern: str
) -> DataFrame:
    entries = with_columns_evaluated_once(
        _read_log_entries(spark, data_dir), headline=entry_headline("entry")
    )
    return entries.where(F.col("headline").rlike(pattern))


def run_log_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log text into one row per timestamped entry, keeping tracebacks with their entry."""
    return _read_log_entries(spark, data_dir).select(
        *LOG_KEY,
        "entry_pos",
        entry_level("entry").alias("level"),
        entry_time("entry").alias("logged_at"),
        entry_message("entry").alias("message"),
    )


def run_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each feed's failed runs by the exception type on the last line of their log."""
    failed_df = read_table(spark, data_dir, "run_logs").where(
        F.col("run_status") == ERROR
    )
    last_line = F.substring_index(F.rtrim("run_log", F.lit("\n")), "\n", -1)
    exception_type = F.nullif(
        F.regexp_extract(last_line, r"\A([A-Za-z0-9._]+):", 1), F.lit("")
    )
    causes = failed_df.groupBy(
        "feed", F.coalesce(exception_type, F.lit("unknown")).alias("error_type")
    ).agg(
        F.count("*").alias("errors"),
        F.count_distinct("run_id").alias("runs"),
        F.min("run_timestamp").alias("first_at"),
        F.max("run_timestamp").alias("last_at"),
    )
    with_totals = causes.join(failed_df.groupBy("feed").count(), "feed")
    return with_totals.withColumn("share", F.expr("errors / count")).drop("count")


def category_extract_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute extraction time and failed pages per category. Each page is timed until the next log entry."""
    duration_seconds = seconds_between(entry_time("entry"), entry_time("next_entry"))
    pages = with_columns_evaluated_once(
        _read_matching_log_entries(spark, data_dir, _PAGE_MESSAGE_PATTERN),
        category_name=F.regexp_extract("headline", _PAGE_MESSAGE_PATTERN, 1),
        ms=(duration_seconds * 1000).cast("long"),
        failed=entry_message("next_entry").startswith("<Response ["),
    )
    return pages.groupBy("feed", "category_name").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count("*").alias("pages"),
        F.count_if("failed").alias("failed_pages"),
        F.sum("ms").alias("total_ms"),
        F.max("ms").alias("slowest_ms"),
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the logged row count of each run and table against the distinct records stored."""
    join_key = [*RUN_KEY, "table_name"]
    logged_table, row_count = (
        F.regexp_extract("headline", _LOAD_MESSAGE_PATTERN, group) for group in (1, 2)
    )
    logged_counts = (
        _read_matching_log_entries(spark, data_dir, _LOAD_MESSAGE_PATTERN)
        .groupBy(*RUN_KEY, logged_table.alias("table_name"))
        .agg(F.sum(row_count.try_cast("long")).alias("logged_rows"))
    )
    stored_counts = (
        count_distinct_ids(
            read_all_listings(spark, data_dir), [*RUN_KEY, "slug"], "record_id"
        )
        .groupBy(*RUN_KEY, table_name("slug").alias("table_name"))
        .agg(
            F.expr("sum(ids) AS kept_rows"), F.expr("sum(rows - ids) AS repeated_rows")
        )
    )
    verdict_sql = """CASE
        WHEN kept_rows IS NULL THEN 'not_kept'
        WHEN logged_rows IS NULL THEN 'not_logged'
        WHEN logged_rows = kept_rows THEN 'match'
        ELSE 'differs' END"""
    return logged_counts.join(stored_counts, join_key, "full").withColumn(
        "verdict", F.expr(verdict_sql)
    )
