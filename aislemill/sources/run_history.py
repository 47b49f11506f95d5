"""Parsing of the audit log into runs, settings and log entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislemill.functions.json_values import get_as_text
from aislemill.operators.evaluation import with_columns_evaluated_once, with_parsed_json
from aislemill.sinks.run_log import COMPLETED, ERROR, LOG_KEY, STARTED

RUN_KEY = ["feed", "run_id"]
SECRET_SETTING = "subscription_key"
MASK = "***"

_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"
_TIME_LENGTH = len(_TIME_FORMAT)
_ENTRY_PREFIX_PATTERN = (
    r"\[[A-Z]+\]\[[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}\]: "
)


def format_log_entry(level: str, timestamp: Column, *message: Column | str) -> Column:
    """Build one log entry in the format that :func:`scan_entries` parses."""
    parts = [
        f"[{level}][",
        F.date_format(timestamp, _TIME_FORMAT),
        "]: ",
        *message,
        "\n",
    ]
    return F.concat(*map(F.lit, parts))


def with_settings(log_df: DataFrame) -> DataFrame:
    """Add ``settings``, parsed from each row's run config, and the configured ``store``."""
    parsed_df = with_parsed_json(log_df, "run_config", "settings")
    return parsed_df.withColumn("store", get_as_text("settings", "$.extract.store_id"))


def aggregate_runs(log_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per feed and run_id, with its timestamps, outcome and ``extra_aggs``."""
    return (
        log_df.groupBy(*RUN_KEY)
        .agg(
            F.expr(f"count_if(run_status = '{STARTED}') AS starts"),
            F.expr(
                f"min(run_timestamp) FILTER (WHERE run_status = '{STARTED}') AS started_at"
            ),
            F.expr(
                f"max(run_timestamp) FILTER (WHERE run_status = '{COMPLETED}') AS completed_at"
            ),
            F.expr(
                f"max(run_timestamp) FILTER (WHERE run_status = '{ERROR}') AS failed_at"
            ),
            *extra_aggs,
        )
        .selectExpr(
            "*",
            "greatest(completed_at, failed_at) AS ended_at",
            f"""CASE WHEN failed_at IS NOT NULL THEN '{ERROR}'
                 WHEN completed_at IS NOT NULL THEN '{COMPLETED}'
                 ELSE 'Unfinished' END AS outcome""",
        )
    )


def scan_entries(log_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each log into one row per entry, with ``entry_pos``, ``entry`` and ``next_entry``.

    An entry extends from its prefix to the next line that starts with a prefix, so a traceback stays
    with its entry. Text before the first entry is dropped.
    """
    parts = F.split(F.concat(F.lit("\n"), "run_log"), rf"\n(?={_ENTRY_PREFIX_PATTERN})")
    split_df = with_columns_evaluated_once(log_df, _pieces=parts)
    entry_pairs = F.expr(
        """arrays_zip(
        slice(_pieces, 2, array_size(_pieces)), slice(_pieces, 3, array_size(_pieces)))"""
    )
    return split_df.select(
        *LOG_KEY, *extra_cols, F.posexplode(entry_pairs).alias("entry_pos", "_pair")
    ).selectExpr(
        *LOG_KEY,
        *extra_cols,
        "entry_pos",
        "_pair.`0` AS entry",
        "_pair.`1` AS next_entry",
    )


def entry_level(entry_col: str) -> Column:
    return F.substr(F.substring_index(entry_col, "]", 1), F.lit(2))


def entry_time(entry_col: str) -> Column:
    """Parse the timestamp in an entry's prefix, returning null if it is invalid."""
    timestamp_str = F.substr(
        F.col(entry_col), F.instr(entry_col, "]") + 2, F.lit(_TIME_LENGTH)
    )
    # A cast alone would accept year 0 and roll second 60 over into the next minute.
    is_in_range = ~timestamp_str.startswith("0000") & (
        F.substring(timestamp_str, 18, 2) < "60"
    )
    return F.when(
        is_in_range,
        F.replace(timestamp_str, F.lit(","), F.lit(".")).try_cast("timestamp_ntz"),
    )


def entry_message(entry_col: str) -> Column:
    """Extract the text after an entry's prefix, stripping trailing newlines."""
    start = F.instr(entry_col, "]") + len("][") + _TIME_LENGTH + len("]: ")
    return F.rtrim(F.substr(F.col(entry_col), start), F.lit("\n"))


def entry_headline(entry_col: str) -> Column:
    """Extract the first line of an entry's message."""
    return F.substring_index(entry_message(entry_col), "\n", 1)
