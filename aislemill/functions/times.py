"""Arithmetic on UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_of(moment: Column | str) -> Column:
    """Return the Monday on or before ``moment``."""
    return F.trunc(F.to_date(moment), "week")


def offer_week_of(moment: Column | str) -> Column:
    """Return the Wednesday on or before ``moment``, since offers change on Wednesdays."""
    return F.next_day(F.date_sub(F.to_date(moment), 7), "Wed")


def interval(duration: str) -> Column:
    """Build an interval literal from a fixed duration such as ``"15 minutes"``."""
    return F.expr(f"INTERVAL {duration}")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def period_number(moment: Column, duration: str) -> Column:
    """Return the index of the tumbling window of ``duration`` that contains ``moment``, counted from 0001-01-01."""
    elapsed = moment - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return F.call_function("div", elapsed, interval(duration))


def utc_now() -> Column:
    """Return the current UTC time as a literal, so that retried tasks write the same value."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return F.lit(now.isoformat()).cast("timestamp_ntz")
