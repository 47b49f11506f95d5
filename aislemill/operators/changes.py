"""Change data capture between consecutive versions of a set of items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislemill.operators.groups import SkewAwareGroups
from aislemill.operators.ordered import OrderedGroups, adjacent_value


def diff_consecutive_versions(
    df: DataFrame,
    series_cols: Sequence[str],
    version_cols: Sequence[str],
    item_col: str,
    value_col: str,
    changed_label: str = "changed",
) -> DataFrame:
    """Compare each version of a series with the previous version.

    Args:
        df: The items in each version. A null item only marks that its version exists, and duplicate
            items resolve to their minimum value. This DataFrame is scanned twice.
        series_cols: The columns that identify an independent series.
        version_cols: The columns that identify and order the versions within a series.

    Returns:
        The series, version and item columns, ``previous`` (a struct of the previous version's
        columns), ``old_value``, ``new_value`` and ``change``: added, removed or ``changed_label``.
    """
    groups = SkewAwareGroups.measure(df, series_cols)
    current_version = F.struct(*version_cols)
    versions = OrderedGroups.of(
        df.select(*series_cols, *version_cols).distinct(), groups, version_cols
    )
    versions = versions.fold(
        before={"_before": adjacent_value(current_version)},
        after={"_after": adjacent_value(current_version)},
    )
    # Each row is the new side of its own version's diff and the old side of the next version's diff.
    diff_sides = F.array(
        F.struct(current_version.alias("_version"), F.col("_before").alias("previous")),
        F.struct(F.col("_after").alias("_version"), current_version.alias("previous")),
    )
    diff_df = (
        groups.refine(df, version_cols)
        .join(df.where(F.isnotnull(item_col)), versions.rows)
        .select(
            *series_cols,
            item_col,
            value_col,
            F.posexplode(diff_sides).alias("_is_old", "_side"),
        )
        .select(*series_cols, item_col, value_col, "_is_old", "_side.*")
        .where("_version IS NOT NULL AND previous IS NOT NULL")
        .groupBy(*series_cols, "_version", "previous", item_col)
        .agg(
            F.expr(f"min(`{value_col}`) FILTER (WHERE _is_old = 1) AS old_value"),
            F.expr(f"min(`{value_col}`) FILTER (WHERE _is_old = 0) AS new_value"),
            F.expr("max(_is_old) = 0 AS _added"),
            F.expr("min(_is_old) = 1 AS _removed"),
        )
        .where("_added OR _removed OR old_value IS DISTINCT FROM new_value")
    )
    change_type = F.when(F.col("_added"), "added").when(F.col("_removed"), "removed")
    change_type = change_type.otherwise(changed_label).alias("change")
    return diff_df.select(
        *series_cols,
        "_version.*",
        item_col,
        "previous",
        change_type,
        "old_value",
        "new_value",
    )
