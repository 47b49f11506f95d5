"""GTIN barcode validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislemill.functions.text import remove_spaces

GTIN_DIGITS = 14


def parse_gtin(barcode: Column | str) -> Column:
    """Parse a barcode as a long, ignoring spaces. Return null unless it has 8, 12, 13 or 14 digits."""
    digits = F.regexp_extract(
        remove_spaces(barcode), r"\A(?:[0-9]{12,14}|[0-9]{8})\z", 0
    )
    return F.when(digits != "", digits.cast("long"))


def is_valid_gtin(gtin_col: str) -> Column:
    """Check that a :func:`parse_gtin` value is nonzero and has a valid check digit."""
    # Weights alternate 1, 3, 1, 3, ... from right to left, starting at the check digit.
    weighted_sum = " + ".join(
        f"`{gtin_col}` div {10**position} % 10 * {3 if position % 2 else 1}"
        for position in range(GTIN_DIGITS)
    )
    return F.expr(f"`{gtin_col}` > 0 AND ({weighted_sum}) % 10 = 0")


def gtin14(gtin_col: str) -> Column:
    """Zero-pad a :func:`parse_gtin` value to 14 digits."""
    return F.lpad(F.col(gtin_col).cast("string"), GTIN_DIGITS, "0")


def classify_barcode(barcode_col: str, gtin_col: str) -> Column:
    """Classify a barcode as missing, malformed, placeholder, bad_check or valid, in that order of precedence."""
    return (
        F.when(F.isnull(barcode_col) | (remove_spaces(barcode_col) == ""), "missing")
        .when(F.isnull(gtin_col), "malformed")
        .when(F.col(gtin_col) == 0, "placeholder")
        .when(is_valid_gtin(gtin_col), "valid")
        .otherwise("bad_check")
    )
