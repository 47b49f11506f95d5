"""Flatten nested data: JSON with an unknown schema into rows, and typed structs into columns."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislemill.functions.json_parsing import unfold_variant_sql
from aislemill.functions.json_values import is_object, json_type, nesting_levels
from aislemill.functions.prices import nan_to_null
from aislemill.operators.evaluation import with_columns_evaluated_once

# Nesting levels flattened by generated code. Deeper objects fall back to a slower loop with no depth limit.
_COMPILED_LEVELS = 3


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as field access."""
    return "`" + name.replace("`", "``") + "`"


def explode_json_leaves(
    df: DataFrame, record_col: str, separator: str = ".", mark_records: bool = False
) -> DataFrame:
    """Explode each record into one row per leaf value (neither an object nor null), at any depth.

    Args:
        record_col: A column of JSON objects, represented as maps from keys to variants.
        separator: The delimiter used to join nested keys into a path.
        mark_records: Also emit one row with a null path per record, so records can be counted.

    Returns:
        The other columns, plus ``path``, ``value`` (a variant) and ``kind``. Arrays are not exploded.
    """
    passthrough_cols = [name for name in df.columns if name != record_col]
    if mark_records:
        with_marker_sql = (
            f"if(size({record_col}) > 0, array(NULL, {record_col}), array(NULL))"
        )
        df = df.withColumn(record_col, F.expr(f"explode({with_marker_sql})"))

    def explode_children(parent_df: DataFrame, generator_sql: str) -> DataFrame:
        return parent_df.selectExpr(
            "*", f"{generator_sql} AS (_key, _member)"
        ).selectExpr(
            *passthrough_cols,
            f"coalesce(path || '{separator}' || _key, path) AS path",
            "coalesce(_member, value) AS value",
        )

    exploded = df.selectExpr(
        *passthrough_cols, f"explode_outer({record_col}) AS (path, value)"
    )
    for _ in range(_COMPILED_LEVELS):
        exploded = explode_children(
            exploded, f"explode_outer({_variant_to_map_sql('value')})"
        )
    exploded = exploded.withColumn(
        "_levels", F.when(is_object("value"), nesting_levels("value"))
    )
    exploded = explode_children(
        exploded.withColumn("_deep", _flatten_deep_members(separator)),
        "inline_outer(_deep)",
    )
    leaves = with_columns_evaluated_once(exploded, kind=json_type("value"))
    return leaves.where(
        f"kind NOT IN ('object', 'null') OR ({mark_records} AND path IS NULL)"
    )


def _variant_to_map_sql(variant_sql: str) -> str:
    return f"try_variant_get({variant_sql}, '$', 'map<string, variant>')"


def _flatten_deep_members(separator: str) -> Column:
    """Flatten ``value`` into its paths and non-object values, with one pass per element of ``_levels``."""
    children_sql = f"""coalesce(
        transform(map_entries({_variant_to_map_sql("parent.member")}), child -> named_struct(
            'path', concat_ws('{separator}', parent.path, child.key), 'member', {unfold_variant_sql("child.value")})),
        array(parent))"""
    return F.expr(f"""aggregate(
        _levels,
        array(named_struct('path', cast(NULL AS STRING), 'member', value)),
        (entries, level) -> flatten(transform(entries, parent -> {children_sql})))""")


def flatten_structs(df: DataFrame) -> DataFrame:
    """Replace struct columns with their leaf fields, using dotted names. Arrays are not exploded."""

    def iter_leaf_exprs(
        schema: StructType, parent_path: tuple[str, ...]
    ) -> Iterator[str]:
        for field in schema:
            path = (*parent_path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_exprs(field.dataType, path)
            else:
                yield f"{'.'.join(map(quoted, path))} AS {quoted('.'.join(path))}"

    return df.selectExpr(*iter_leaf_exprs(df.schema, ()))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column. The string 'NaN' is left unchanged."""
    float_cols = [
        name for name, data_type in df.dtypes if data_type in ("float", "double")
    ]
    return df.withColumns({name: nan_to_null(quoted(name)) for name in float_cols})
