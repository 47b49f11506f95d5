"""Parse pack sizes and shelf unit prices into normalized numeric values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislemill.functions.lookup import lookup
from aislemill.functions.text import remove_spaces
from aislemill.operators.evaluation import with_columns_evaluated_once

_NUMBER_PATTERN = r"([0-9]+(?:\.[0-9]+)?)"
_PACK_SIZE_PATTERN = rf"\A(?:([0-9]+)x)?{_NUMBER_PATTERN}(g|kg|ml|l|pack)\z"
_UNIT_PRICE_PATTERN = rf"\A\${_NUMBER_PATTERN}/{_NUMBER_PATTERN}(g|kg|ml|l|ea)\z"


def _parse_scaled_decimal(digits: Column, exponent: Column) -> Column:
    """Parse a decimal string scaled by a power of ten.

    Appending the exponent makes the value an integer before the cast to double, so 1.1kg and 1100g
    compare exactly equal and a quotient is rounded only once.
    """
    return F.when(digits != "", F.concat(digits, exponent).try_cast("double"))


def _extract_regex_groups(
    df: DataFrame, text: Column, pattern: str
) -> tuple[DataFrame, list[Column]]:
    """Add the three capture groups of ``pattern`` as ``_parts``; return the DataFrame and a column per group."""
    groups = F.array(*[F.regexp_extract(text, pattern, group) for group in (1, 2, 3)])
    return with_columns_evaluated_once(df, _parts=groups), [
        F.get("_parts", index) for index in range(3)
    ]


def with_pack_size(df: DataFrame, size_col: str) -> DataFrame:
    """Parse a size such as 6x250mL into ``amount`` and ``measure`` (g, ml or ea), or nulls if invalid."""
    cleaned_size = remove_spaces(F.lower(size_col))
    normalized_size = F.when(cleaned_size == "each", "1pack").otherwise(cleaned_size)
    parsed_df, (multiplier, number, unit) = _extract_regex_groups(
        df, normalized_size, _PACK_SIZE_PATTERN
    )
    amount_micros = _parse_scaled_decimal(
        number, F.when(unit.isin("kg", "l"), "e9").otherwise("e6")
    )
    pack_count = F.when(multiplier != "", multiplier.try_cast("double")).otherwise(1.0)
    measure = lookup(unit, {"g": "g", "kg": "g", "ml": "ml", "l": "ml", "pack": "ea"})
    return with_columns_evaluated_once(
        parsed_df, amount=pack_count * amount_micros / 1e6, measure=measure
    ).drop("_parts")


def with_unit_price(df: DataFrame, label_col: str) -> DataFrame:
    """Parse a label like $1.25 / 100G into ``base_unit`` (kg, l or ea) and ``unit_price``, or nulls if invalid."""
    cleaned_label = F.replace(remove_spaces(F.lower(label_col)), F.lit(","), F.lit(""))
    parsed_df, (price, quantity, unit) = _extract_regex_groups(
        df, cleaned_label, _UNIT_PRICE_PATTERN
    )
    dividend = _parse_scaled_decimal(
        price, F.when(unit.isin("g", "ml"), "e9").otherwise("e6")
    )
    divisor = _parse_scaled_decimal(quantity, F.lit("e6"))
    base_unit = F.when(
        divisor > 0,
        lookup(unit, {"g": "kg", "kg": "kg", "ml": "l", "l": "l", "ea": "ea"}),
    )
    unit_price = F.try_divide(dividend, divisor)
    return with_columns_evaluated_once(
        parsed_df, base_unit=base_unit, unit_price=unit_price
    ).drop("_parts")
