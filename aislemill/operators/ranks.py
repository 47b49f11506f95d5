"""Exact medians and other order statistics that never hold a group's values in memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from aislemill.operators.groups import SkewAwareGroups
from aislemill.operators.ordered import OrderedGroups, total

# Ranks are 1-based SQL expressions in terms of n, the number of values in the group.
LOWER_MEDIAN = "(n + 1) div 2"
UPPER_MEDIAN = "n div 2 + 1"


def rank_distinct_values(
    df: DataFrame, groups: SkewAwareGroups, value_col: str, *value_aggregates: Column
) -> GroupedData:
    """Count and rank each group's distinct values, for aggregation with :func:`value_at_rank`.

    The grouped rows contain ``value_col``, the group's non-null value count as ``n``, and the
    ``value_aggregates`` computed per distinct value.
    """
    value_counts = df.groupBy(*groups.keys, value_col).agg(
        F.count(value_col).alias("_ties"), *value_aggregates
    )
    ordered = OrderedGroups.of(value_counts, groups, [value_col]).fold(
        before={"_below": total("_ties")}, after={"_above": total("_ties")}
    )
    ranked = ordered.rows.selectExpr(
        "*",
        f"`{value_col}` AS _value",
        "zeroifnull(_below) + 1 AS _first_rank",
        "zeroifnull(_below) + _ties AS _last_rank",
        "zeroifnull(_below) + _ties + zeroifnull(_above) AS n",
    )
    return ranked.groupBy(*groups.keys)


def value_at_rank(rank: str) -> Column:
    """Return an aggregate expression that selects the value at ``rank`` in ascending order."""
    return F.expr(
        f"max(CASE WHEN {rank} BETWEEN _first_rank AND _last_rank THEN _value END)"
    )
