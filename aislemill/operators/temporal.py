"""As-of joins, trailing windows and interval overlaps, each linear in its input and output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislemill.functions.times import interval, period_number
from aislemill.operators.groups import SkewAwareGroups
from aislemill.operators.ordered import OrderedGroups, highest, lowest, total
from aislemill.operators.ranges import expand_range
from aislemill.storage import materialize


def asof_join(
    df: DataFrame,
    events: DataFrame,
    groups: SkewAwareGroups,
    time_col: str,
    tolerance: str,
    forward: bool = False,
) -> DataFrame:
    """Join each row to its group's nearest event at or before its time (at or after, if ``forward``).

    The match is added as the struct ``event``, which is null if there is none within ``tolerance``.
    Events must be unique per group and time. Both inputs are unioned into one sorted timeline, so
    no row is ever paired with more than one event.
    """
    payload_columns = [
        name for name in events.columns if name not in (*groups.keys, time_col)
    ]
    # On equal timestamps, events must sort on the side being searched so that exact matches count.
    probe_rows = df.withColumns({"_turn": F.lit(0), "_tie": F.xxhash64(*df.columns)})
    event_rows = events.select(
        *groups.keys,
        time_col,
        F.lit(1 if forward else -1).alias("_turn"),
        F.struct(time_col, *payload_columns).alias("_event"),
    )
    timeline = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    ordered = OrderedGroups.of(timeline, groups, [time_col, "_turn", "_tie"])
    if forward:
        ordered = ordered.fold(after={"event": lowest("_event")})
    else:
        ordered = ordered.fold(before={"event": highest("_event")})
    within_tolerance = F.abs(F.col("event")[time_col] - F.col(time_col)) <= interval(
        tolerance
    )
    event = F.when(within_tolerance, F.col("event")).alias("event")
    return ordered.rows.where("_turn = 0").select(*df.columns, event)


def add_trailing_count_and_max(
    df: DataFrame, groups: SkewAwareGroups, time_col: str, value_col: str, duration: str
) -> DataFrame:
    """Add ``prior_count`` and ``prior_max`` over the trailing ``duration``, excluding the current row.

    Timestamps must be unique within a group. A sliding frame would be rescanned for every row.
    Instead, time is bucketed into periods of ``duration``: a trailing window is then a prefix of the
    row's own period plus a suffix of the previous period, and both are running aggregates.
    """
    # Duplicate each row at its expiry time, when it leaves the trailing windows of later rows.
    duplicated = df.withColumn("_echo", F.expr("explode(array(false, true))"))
    is_expiry = F.col("_echo")
    event_time = F.when(is_expiry, F.col(time_col) + interval(duration)).otherwise(
        F.col(time_col)
    )
    timeline = duplicated.withColumns(
        {"_at": event_time, "_period": period_number(event_time, duration)}
    )
    aggregated = OrderedGroups.of(
        timeline, groups, ["_at", "_echo"], within=["_period"]
    ).fold(
        before={
            "_own": total(F.when(~is_expiry, 1)),
            "_own_max": highest(F.when(~is_expiry, F.col(value_col))),
        },
        after={
            "_past": total(F.when(is_expiry, 1)),
            "_past_max": highest(F.when(is_expiry, F.col(value_col))),
        },
    )
    return aggregated.rows.where(~is_expiry).select(
        *df.columns,
        F.expr("zeroifnull(_own) + zeroifnull(_past) AS prior_count"),
        F.expr("greatest(_own_max, _past_max) AS prior_max"),
    )


def find_overlapping_intervals(
    intervals: DataFrame,
    groups: SkewAwareGroups,
    id_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Return pairs of overlapping intervals within each group, as the structs ``earlier`` and ``later``.

    Intervals must start before they end; those that only touch don't overlap. When numbered by
    start, an interval overlaps exactly the subsequent ones that start before it ends. Its matches
    are therefore a contiguous range of row numbers, and no non-overlapping pair is ever generated.
    """
    keys = list(groups.keys)
    endpoints = intervals.select(
        *keys,
        id_col,
        F.struct(id_col, start_col, end_col).alias("_interval"),
        F.posexplode(F.array(end_col, start_col)).alias("_opens", "_at"),
    )
    ordered = OrderedGroups.of(endpoints, groups, ["_at", "_opens", id_col])
    numbered = materialize(
        ordered.fold(before={"_opened": total("_opens")})
        .rows.groupBy(*keys, "_interval")
        .agg(
            F.expr("min(zeroifnull(_opened)) + 1 AS _own"),
            F.expr("max(_opened) AS _reach"),
        )
    )
    earlier = expand_range(
        numbered, [*keys, "_own"], F.col("_own") + 1, F.col("_reach"), "_number"
    )
    later = numbered.selectExpr(*keys, "_own AS _number", "_interval AS later")
    return earlier.join(later, [*keys, "_number"]).selectExpr(
        *keys, "_interval AS earlier", "later"
    )
