"""Price validation and discount detection."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    return F.when(~F.isnan(value), F.col(value) if isinstance(value, str) else value)


def is_valid_price(price: Column) -> Column:
    """Check that a price is finite and positive. Spark orders NaN above infinity, so NaN is rejected too."""
    return (price > 0) & (price < math.inf)


def is_discounted(price: Column, was_price: Column) -> Column:
    """Check whether ``was_price`` is finite and greater than ``price``. Never returns null."""
    return F.coalesce((was_price > price) & (was_price < math.inf), F.lit(False))
