"""Typed accessors for JSON values stored as Spark variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislemill.functions.json_parsing import whole_text
from aislemill.functions.lookup import lookup

# Maps the first two letters of a schema_of_variant type name to its JSON type.
_JSON_TYPES = {
    "ST": "string",
    "BI": "number",
    "DE": "number",
    "DO": "number",
    "BO": "boolean",
    "AR": "array",
    "OB": "object",
    "VO": "null",
}


def json_type(value: Column | str) -> Column:
    """Return the JSON type: string, number, boolean, array, object or null. A missing value gives SQL null."""
    # Detect non-empty arrays first, since Spark would recursively infer the schema of every element.
    has_element = F.isnotnull(F.try_variant_get(value, "$[0]", "variant"))
    inferred_type = lookup(F.substring(F.schema_of_variant(value), 1, 2), _JSON_TYPES)
    return F.when(has_element, "array").otherwise(inferred_type)


def is_object(value: Column | str, path: str = "$") -> Column:
    """Check whether the value at ``path`` is a JSON object. Never returns null."""
    return F.isnotnull(F.try_variant_get(value, path, "struct<>"))


def members(value: Column | str, path: str = "$") -> Column:
    """Return the object at ``path`` as a map of variants, or null for any other type."""
    return F.try_variant_get(value, path, "map<string,variant>")


def elements(value: Column | str, path: str = "$") -> Column:
    """Return the array at ``path`` as an array of variants, or null for any other type."""
    return F.try_variant_get(value, path, "array<variant>")


def get_as_text(value: Column | str, path: str = "$") -> Column:
    """Return the value at ``path`` as text: strings unchanged, nulls as null, other types as compact JSON."""
    return F.try_variant_get(value, path, "string")


def get_strict_string(value: Column | str, path: str) -> Column:
    """Return the string at ``path``, or null for any other type."""
    return _get_if_type(value, path, "string")


def get_strict_integer(value: Column | str, path: str) -> Column:
    """Return the 64-bit integer at ``path``, or null for fractions, numeric strings and any other type."""
    return _get_if_type(value, path, "bigint")


def _get_if_type(value: Column | str, path: str, data_type: str) -> Column:
    actual_type = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(
        actual_type == data_type.upper(), F.try_variant_get(value, path, data_type)
    )


def strict_cast_sql(value: str, data_type: str) -> str:
    """Build SQL that casts a variant to BIGINT, DOUBLE or BOOLEAN, yielding null on a type mismatch."""
    numeric_prefixes = [
        prefix for prefix, type_name in _JSON_TYPES.items() if type_name == "number"
    ]
    allowed = ", ".join(
        map(repr, numeric_prefixes if data_type == "DOUBLE" else [data_type[:2]])
    )
    cast_sql = f"try_cast({value} AS {data_type})"
    return f"if({cast_sql} IS NOT NULL AND left(schema_of_variant({value}), 2) IN ({allowed}), {cast_sql}, NULL)"


def variant_to_string_sql(value: str) -> str:
    """Build SQL that casts a variant to a string, formatting whole numbers as plain digits.

    Spark stores numbers in scientific notation as doubles and would otherwise print the exponent.
    """
    is_whole_double = (
        f"try_cast({value} AS DOUBLE) % 1 = 0 AND schema_of_variant({value}) = 'DOUBLE'"
    )
    digits = f"string(try_cast({value} AS DECIMAL(38, 0)))"
    return (
        f"coalesce(if({is_whole_double}, {digits}, NULL), try_cast({value} AS STRING))"
    )


def to_compact_json(value: Column | str) -> Column:
    """Serialize a variant, or a map of variants, of any depth to compact JSON."""
    return whole_text(F.to_json(value))


def nesting_levels(value: Column | str) -> Column:
    """Return the sequence from 1 to the value's maximum object nesting depth, for iterating over levels."""
    without_escapes = F.regexp_replace(to_compact_json(value), r"\\.", "")
    without_strings = F.regexp_replace(without_escapes, '"[^"]*"', "")
    braces = F.regexp_extract_all(without_strings, F.lit("[{}]"), 0)

    def update_depths(depths: Column, brace: Column) -> Column:
        """Update the ``[current depth, maximum depth]`` accumulator."""
        current_depth = F.get(depths, 0) + F.when(brace == "{", 1).otherwise(-1)
        return F.array(current_depth, F.greatest(current_depth, F.get(depths, 1)))

    return F.sequence(
        F.lit(1), F.get(F.aggregate(braces, F.lit([0, 1]), update_depths), 1)
    )


def set_json_field(value: Column | str, key: str, field_value: Column) -> Column:
    """Return the object ``value`` as a map, with ``key`` set to the variant ``field_value``."""
    other_fields = F.map_filter(members(value), lambda name, _: name != key)
    return F.map_concat(other_fields, F.create_map(F.lit(key), field_value))


def to_json_with_nulls(value: Column | str) -> Column:
    """Serialize to compact JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})
