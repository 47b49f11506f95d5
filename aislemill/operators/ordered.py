"""Running aggregates over ordered groups that never sort a hot group in a single task.

Regular groups use plain window functions. Hot groups are range-partitioned into slices. Each slice
gets its own window, and a one-row summary per slice propagates the aggregate across slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislemill.operators.groups import SkewAwareGroups
from aislemill.session import parallelism
from aislemill.storage import materialize

_SLICE = "_slice"
_UNSLICED = -1
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class DirectionalAggregate:
    """An aggregate of ``value`` over the rows either preceding or following the current row.

    Attributes:
        aggregate: The aggregate function; None takes the adjacent row's value (lag or lead).
        merge: Merges the partial results for nearer and farther rows; either may be null.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column] | None
    merge: Callable[[Column, Column], Column]

    def over(
        self, keys: Sequence[str], order_by: Sequence[str], forward: bool
    ) -> Column:
        """Return the aggregate as a window expression."""
        window = Window.partitionBy(*keys)
        if self.aggregate is None:
            return (F.lead if forward else F.lag)(self.value).over(
                window.orderBy(*order_by)
            )
        # Spark updates a growing frame incrementally but recomputes a shrinking one for every row.
        window = window.orderBy(*(map(F.desc, order_by) if forward else order_by))
        return self.aggregate(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def summary(self, order_by: Sequence[str], forward: bool) -> Column:
        """Return the partial aggregate that a whole slice contributes to other slices."""
        if self.aggregate is None:
            return (F.min_by if forward else F.max_by)(self.value, F.struct(*order_by))
        return self.aggregate(self.value)


def total(value: Column | str) -> DirectionalAggregate:
    """Return a running sum, which is null if there are no values."""
    return DirectionalAggregate(
        value, F.sum, lambda near, far: F.coalesce(near + far, near, far)
    )


def highest(value: Column | str) -> DirectionalAggregate:
    """Return a running maximum that ignores nulls."""
    return DirectionalAggregate(value, F.max, F.greatest)


def lowest(value: Column | str) -> DirectionalAggregate:
    """Return a running minimum that ignores nulls."""
    return DirectionalAggregate(value, F.min, F.least)


def adjacent_value(value: Column | str) -> DirectionalAggregate:
    """Return the lag or lead of ``value``, which must be non-null; wrap nullable values in a struct."""
    return DirectionalAggregate(value, None, F.coalesce)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows, ordered by columns that are unique within each group."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        groups: SkewAwareGroups,
        order_by: Sequence[str],
        within: Sequence[str] = (),
    ) -> OrderedGroups:
        """Order ``df`` within ``groups``, optionally subdivided by the ``within`` columns."""
        keys = (*groups.keys, *within)
        if not groups.hot_hashes:
            return cls(df, keys, tuple(order_by), sliced=False)
        num_slices = max(
            _SLICES_PER_TASK * parallelism(df.sparkSession), groups.tasks or 0
        )
        hot_df = df.where(groups.is_hot).repartitionByRange(
            num_slices, *keys, *order_by
        )
        # Range boundaries are sampled, so materialize the slices to keep their IDs stable.
        hot_df = materialize(hot_df.withColumn(_SLICE, F.spark_partition_id()))
        regular_df = df.where(~groups.is_hot).withColumn(_SLICE, F.lit(_UNSLICED))
        frame = regular_df.unionByName(hot_df)
        return cls(
            groups.deal(frame, [*keys, _SLICE]) if groups.tasks else frame,
            keys,
            tuple(order_by),
            sliced=True,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, including all aggregate columns added so far."""
        return self.frame.drop(_SLICE) if self.sliced else self.frame

    def fold(
        self,
        before: Mapping[str, DirectionalAggregate] | None = None,
        after: Mapping[str, DirectionalAggregate] | None = None,
    ) -> OrderedGroups:
        """Add named aggregates over the group's rows strictly ``before`` and ``after`` each row."""
        aggregates = {name: (agg, False) for name, agg in (before or {}).items()}
        aggregates |= {name: (agg, True) for name, agg in (after or {}).items()}
        keys = [*self.keys, _SLICE] if self.sliced else self.keys
        window_exprs = {
            name: agg.over(keys, self.order, forward)
            for name, (agg, forward) in aggregates.items()
        }
        frame = self.frame.withColumns(window_exprs)
        if self.sliced:
            merged_exprs = {
                name: agg.merge(F.col(name), F.col(f"_carried.{name}"))
                for name, (agg, _) in aggregates.items()
            }
            # Struct equality is null-safe on fields, matching how window partition keys compare.
            join_condition = F.struct(*keys) == F.col("_heir")
            frame = frame.join(
                F.broadcast(self._carried(aggregates)), join_condition, "left"
            )
            frame = frame.withColumns(merged_exprs).drop("_heir", "_carried")
        return replace(self, frame=frame)

    def _carried(
        self, aggregates: Mapping[str, tuple[DirectionalAggregate, bool]]
    ) -> DataFrame:
        """Return the partial aggregates carried across slice boundaries, at most two rows per slice."""
        summaries = [
            agg.summary(self.order, forward).alias(n)
            for n, (agg, forward) in aggregates.items()
        ]
        carry_exprs = {
            name: replace(agg, value=name).over(self.keys, [_SLICE], forward)
            for name, (agg, forward) in aggregates.items()
        }
        return (
            self.frame.where(F.col(_SLICE) != _UNSLICED)
            .groupBy(*self.keys, _SLICE)
            .agg(*summaries)
            .withColumns(carry_exprs)
            .where(" OR ".join(f"`{name}` IS NOT NULL" for name in aggregates))
            .select(
                F.struct(*self.keys, _SLICE).alias("_heir"),
                F.struct(*aggregates).alias("_carried"),
            )
        )


def add_run_ids(ordered: OrderedGroups, value_col: str) -> DataFrame:
    """Add ``stretch``, a run ID shared by consecutive rows with the same non-null ``value_col``."""
    is_run_start = (~F.col(value_col).eqNullSafe(F.col("_previous"))).cast("long")
    ordered = ordered.fold(before={"_previous": adjacent_value(value_col)})
    df = ordered.fold(before={"stretch": total(is_run_start)}).rows
    return df.withColumn("stretch", F.zeroifnull("stretch") + is_run_start).drop(
        "_previous"
    )


def add_row_numbers(ordered: OrderedGroups, output_col: str) -> DataFrame:
    """Add each row's 1-based row number within its group."""
    df = ordered.fold(before={output_col: total(F.lit(1))}).rows
    return df.withColumn(output_col, F.zeroifnull(output_col) + 1)
