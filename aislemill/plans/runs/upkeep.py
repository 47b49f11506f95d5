"""Audit log import and secret redaction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import FEEDS
from aislemill.functions.json_values import (
    is_object,
    to_compact_json,
    get_strict_string,
    set_json_field,
)
from aislemill.operators.evaluation import spread, with_columns_evaluated_once
from aislemill.sinks.namespace import Namespace
from aislemill.sinks.run_log import LOG_KEY, STARTED, RunLog, next_run_id_expr
from aislemill.sources.run_history import MASK, SECRET_SETTING, with_settings
from aislemill.sources.tables import read_table


def append_run_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Import the audit log in two overlapping batches, and return each feed's next run id.

    Start events are appended first, then the full history. Rows already in the log are rejected.
    """
    run_log = RunLog(Namespace.for_job(spark, "audit", target))
    history = read_table(spark, data_dir, "run_logs")
    batches = [history.where(F.col("run_status") == STARTED), history]
    rejected_counts = [
        run_log.append(batch).select("feed", "refused_rows") for batch in batches
    ]
    feeds = spark.range(1).select(F.explode(F.lit(list(FEEDS))).alias("feed"))
    dfs = [run_log.read().select("feed", "run_id"), *rejected_counts, feeds]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined_df.groupBy("feed").agg(
        F.count("run_id").alias("stored_rows"),
        F.zeroifnull(F.sum("refused_rows")).alias("refused_rows"),
        F.count_distinct("run_id").alias("run_ids"),
        next_run_id_expr().alias("next_run_id"),
    )


def redact(log_df: DataFrame) -> DataFrame:
    """Mask each row's API key in its settings and wherever it appears in its log text.

    If the settings are not a JSON object, the key is unknown, so both columns are set to null.
    """
    api_key = F.nullif(
        get_strict_string("settings", f"$.extract.{SECRET_SETTING}"), F.lit("")
    )
    parsed_df = with_columns_evaluated_once(
        with_settings(log_df), secret=api_key, readable=is_object("settings")
    )
    extract_config = F.try_variant_get("settings", "$.extract", "variant")
    extract_config = set_json_field(
        extract_config, SECRET_SETTING, F.lit(MASK).cast("variant")
    )
    masked_exprs = {
        "run_config": to_compact_json(
            set_json_field("settings", "extract", F.to_variant_object(extract_config))
        ),
        "run_log": F.replace("run_log", "secret", F.lit(MASK)),
    }
    had_secret = F.isnotnull("secret")
    redacted_cols = [
        F.when(had_secret, masked_expr).when(F.col("readable"), F.col(name)).alias(name)
        for name, masked_expr in masked_exprs.items()
    ]
    return parsed_df.select(*LOG_KEY, had_secret.alias("had_secret"), *redacted_cols)


def redact_run_logs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the ``redacted_run_logs`` table, a copy of the audit log that is safe to share."""
    redacted_df = redact(spread(read_table(spark, data_dir, "run_logs")))
    return Namespace.for_job(spark, "audit", target).replace(
        "redacted_run_logs", redacted_df
    )
