"""Naming conventions for categories, raw tables and their columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislemill.functions.text import capitalize, find_all_matches

# Replacements that shorten the bundled feed's column names. Order matters: they are applied sequentially.
ABBREVIATIONS = (
    (".", ""),
    ("_", ""),
    ("Attributes", "Attr"),
    ("Maximum", "Max"),
    ("Minimum", "Min"),
    ("ThirdPartyProductInfoThirdParty", "ThirdPartyProduct"),
    ("Additional", "Add"),
    ("Value", "Val"),
    ("Position", "Pos"),
    ("Option", "Opt"),
    ("Childrens", "Child"),
    ("Size", "Sz"),
    ("Clothing", "Cloth"),
    ("Display", "Disp"),
    ("Colour", "Col"),
)

# PostgreSQL truncates longer identifiers.
MAX_IDENTIFIER_BYTES = 63


def category_name(slug: Column | str) -> Column:
    """Capitalize each run of letters and remove hyphens and spaces, e.g. meals-2go -> Meals2Go."""
    tokens = F.transform(find_all_matches(slug, r"\p{L}+|\P{L}+"), capitalize)
    return F.translate(F.array_join(tokens, ""), "- ", "")


def table_name(slug: Column | str) -> Column:
    """Return a category's raw table name, e.g. fruit-veg -> raw_FruitVegProducts."""
    return F.concat(F.lit("raw_"), category_name(slug), F.lit("Products"))


def slug_from_url(url: Column | str) -> Column:
    """Return the text after the last slash: the whole URL if it has none, or '' if it ends with one."""
    return F.substring_index(url, "/", -1)


def abbreviate(path: Column | str) -> Column:
    """Shorten the dotted paths in a column: AdditionalAttributes.MaximumSize gives AddAttrMaxSz."""
    return reduce(
        lambda acc, replacement: F.replace(acc, *map(F.lit, replacement)),
        ABBREVIATIONS,
        path,
    )


def abbreviate_name(path: str) -> str:
    """Abbreviate a single column name. Plain Python equivalent of :func:`abbreviate`."""
    return reduce(
        lambda acc, replacement: acc.replace(*replacement), ABBREVIATIONS, path
    )
