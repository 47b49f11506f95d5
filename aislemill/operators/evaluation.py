"""Helpers that control where, and how often, expensive row-level expressions are evaluated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislemill.functions.json_parsing import parse_deep_json_sql

# The JSON path of the parsed value inside the wrapper array built by with_wrapped_json.
WRAPPED_JSON_ROOT = "$[0]"


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    Catalyst inlines a regular column's expression into every downstream filter on it. Generator
    output is never inlined, and a single-element generator stays inside whole-stage codegen.
    """
    column_list = ", ".join(f"`{name}`" for name in columns)
    generator_sql = f"inline_outer(array(struct({column_list})))"
    return df.withColumns(columns).selectExpr(
        f"* EXCEPT ({column_list})", generator_sql
    )


def with_wrapped_json(df: DataFrame, text_sql: str, output_col: str) -> DataFrame:
    """Parse the SQL expression ``text_sql`` into a variant column, with the value at ``WRAPPED_JSON_ROOT``.

    The column is null unless the text is exactly one complete JSON value. Spark's parser stops
    after the first value and ignores trailing content, so the text is wrapped in an array whose
    second element must equal the text's hash. Duplicate keys are valid JSON, so this also
    configures the session to allow them and keep the last value.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum_sql = f"xxhash64({text_sql})"
    df = with_columns_evaluated_once(
        df, _text=F.expr(f"concat('[', {text_sql}, ',', {checksum_sql}, ']')")
    )
    df = with_columns_evaluated_once(df, _sealed=F.expr(parse_deep_json_sql("_text")))
    validated = F.expr(
        f"if(try_variant_get(_sealed, '$[1]', 'bigint') = {checksum_sql}, _sealed, NULL)"
    )
    return with_columns_evaluated_once(df, **{output_col: validated}).drop(
        "_text", "_sealed"
    )


def with_parsed_json(df: DataFrame, text_sql: str, output_col: str) -> DataFrame:
    """Like :func:`with_wrapped_json`, but copy the value out of the wrapper so its paths start at ``$``."""
    value = F.try_variant_get("_parsed", WRAPPED_JSON_ROOT, "variant")
    return with_columns_evaluated_once(
        with_wrapped_json(df, text_sql, "_parsed"), **{output_col: value}
    ).drop("_parsed")


def lacks_splits(df: DataFrame) -> bool:
    """Return whether a scan has so few partitions that at least half of the cores would be idle."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits; otherwise return it unchanged.

    JSON and log text compress so well that a single split can take seconds to parse.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if lacks_splits(df)
        else df
    )


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting data that is far larger than its compressed files suggest."""
    return df.hint("merge")
