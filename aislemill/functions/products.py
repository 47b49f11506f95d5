"""Rules for deriving a listing's canonical ID and category."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislemill.functions.text import remove_spaces

# The regions in which every canonical product is offered.
LOCATIONS = ("vic", "nsw", "qld", "wa", "sa", "tas", "nt", "act")


def product_id(stockcode: Column, barcode: Column) -> Column:
    """Build the ID ``w<stockcode>-<barcode>`` with spaces removed. Null parts are rendered as "None"."""
    stockcode_str, barcode_str = (
        F.coalesce(part.cast("string"), F.lit("None")) for part in (stockcode, barcode)
    )
    return remove_spaces(F.concat(F.lit("w"), stockcode_str, F.lit("-"), barcode_str))


def canonical_category(slug: Column) -> Column:
    """Map lunch-box to household and leave all other slugs unchanged."""
    return F.when(slug == "lunch-box", "household").otherwise(slug)
