"""Deduplication by key, using aggregation so that hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last record per key by ``order_by``, plus ``aggregates`` over all of the key's rows."""
    return _select_record_per_key(F.max_by, df, keys, order_by, aggregates)


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first record per key by ``order_by``, plus ``aggregates`` over all of the key's rows."""
    return _select_record_per_key(F.min_by, df, keys, order_by, aggregates)


def _select_record_per_key(
    selector: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    record = selector(F.struct(*value_columns), F.struct(*order_by)).alias("_chosen")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(record, *agg_exprs)
        .select(*keys, "_chosen.*", *aggregates)
    )
