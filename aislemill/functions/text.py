"""Unicode-aware normalization of names and brands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def find_all_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of ``pattern`` in order of occurrence."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def capitalize(word: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substr(word, F.lit(2))))


def capitalize_words(text: Column | str) -> Column:
    """Capitalize whitespace-separated words and join them with single spaces. Null becomes ''."""
    return F.concat_ws(" ", F.transform(find_all_matches(text, r"(?U)\S+"), capitalize))


def normalize_text(text: Column | str) -> Column:
    """Lowercase, trim and collapse whitespace. Return null if the result is empty."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " ")), F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens. Null becomes an empty array."""
    return F.transform(
        find_all_matches(F.coalesce(text, F.lit("")), r"[\p{L}\p{N}]+"), F.lower
    )


def remove_spaces(text: Column | str) -> Column:
    return F.replace(text, F.lit(" "), F.lit(""))
