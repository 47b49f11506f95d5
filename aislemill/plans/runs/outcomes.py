"""Run outcomes, durations, overlaps and config changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.functions.json_values import get_as_text, members
from aislemill.functions.times import seconds_between, week_of
from aislemill.operators.changes import diff_consecutive_versions
from aislemill.operators.flatten import explode_json_leaves
from aislemill.operators.groups import SkewAwareGroups
from aislemill.operators.ranks import LOWER_MEDIAN, value_at_rank, rank_distinct_values
from aislemill.operators.temporal import find_overlapping_intervals
from aislemill.sinks.run_log import COMPLETED, ERROR, STARTED
from aislemill.sources.run_history import (
    MASK,
    RUN_KEY,
    SECRET_SETTING,
    aggregate_runs,
    with_settings,
)
from aislemill.sources.tables import read_table
from aislemill.storage import materialize


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run, showing failures, killed runs (Unfinished) and reused ids (multiple starts)."""
    log_df = with_settings(read_table(spark, data_dir, "run_logs"))
    duration_seconds = seconds_between(F.col("started_at"), F.col("ended_at")).cast(
        "double"
    )
    return aggregate_runs(log_df, F.min("store").alias("store")).select(
        *RUN_KEY,
        "store",
        "starts",
        "started_at",
        "ended_at",
        "outcome",
        duration_seconds.alias("seconds"),
    )


def run_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate and the exact median and p95 run duration per feed and week."""
    log_df = read_table(spark, data_dir, "run_logs")
    weekly_groups = SkewAwareGroups.measure(
        log_df.withColumn("week", week_of("run_timestamp")), ["feed", "week"]
    )
    duration_seconds = seconds_between(F.col("started_at"), F.col("completed_at")).cast(
        "double"
    )
    runs = aggregate_runs(log_df).where("starts > 0")
    runs = runs.withColumns(
        {
            "week": week_of("started_at"),
            "seconds": F.when(F.col("outcome") == COMPLETED, duration_seconds),
        }
    )
    count_aggs = F.expr("count(*) AS runs"), F.expr(
        f"count_if(outcome = '{ERROR}') AS errors"
    )
    return rank_distinct_values(
        weekly_groups.gather(runs), weekly_groups, "seconds", *count_aggs
    ).agg(
        F.expr("sum(runs) AS runs"),
        F.expr("max(n) AS completed"),
        F.expr("sum(errors) AS errors"),
        F.expr("sum(runs) - max(n) - sum(errors) AS unfinished"),
        F.expr("max(n) / sum(runs) AS success_rate"),
        value_at_rank(LOWER_MEDIAN).alias("median_seconds"),
        value_at_rank("(95 * n + 99) div 100").alias("p95_seconds"),
    )


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of runs that processed the same store's tables concurrently."""
    runs = run_outcomes(spark, data_dir).where(
        "store IS NOT NULL AND started_at < ended_at"
    )
    runs = materialize(runs.select(*RUN_KEY, "store", "started_at", "ended_at"))
    store_groups = SkewAwareGroups.measure(runs, ["feed", "store"])
    overlap_seconds = seconds_between(
        F.col("later.started_at"), F.least("earlier.ended_at", "later.ended_at")
    )
    return find_overlapping_intervals(
        runs, store_groups, "run_id", "started_at", "ended_at"
    ).select(
        "feed",
        F.least("earlier.run_id", "later.run_id").alias("run_a"),
        F.greatest("earlier.run_id", "later.run_id").alias("run_b"),
        "store",
        F.col("later.started_at").alias("overlap_start"),
        overlap_seconds.cast("double").alias("overlap_seconds"),
    )


def config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settings that changed between a store's consecutive run starts, with API keys masked."""
    partition_cols = ["feed", "store"]
    version_cols = ["run_timestamp", "run_id"]
    start_events = read_table(spark, data_dir, "run_logs").where(
        F.col("run_status") == STARTED
    )
    configs = with_settings(start_events).where("store IS NOT NULL")
    leaves = explode_json_leaves(
        configs.select(
            *partition_cols, *version_cols, members("settings").alias("config")
        ),
        "config",
    )
    setting = F.struct("kind", get_as_text("value").alias("text")).alias("setting")
    settings = materialize(
        leaves.select(*partition_cols, *version_cols, "path", setting)
    )
    is_secret = F.col("path").endswith(SECRET_SETTING)
    masked_cols = [
        F.when(is_secret & F.isnotnull(name), MASK)
        .otherwise(F.col(f"{name}.text"))
        .alias(name)
        for name in ("old_value", "new_value")
    ]
    changes = diff_consecutive_versions(
        settings, partition_cols, version_cols, "path", "setting"
    )
    return changes.select(*RUN_KEY, "run_timestamp", "path", "store", *masked_cols)
