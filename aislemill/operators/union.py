"""Union of DataFrames with schema drift in their columns and types."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    NumericType,
    StructField,
)

from aislemill.operators.flatten import quoted


def union_with_schema_drift(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union flat DataFrames by column name, keeping duplicates and filling missing columns with null.

    Mixed integral and fractional types widen to double, and non-numeric conflicts resolve to string.
    Spark's implicit coercion would cast strings to numbers, turning the code '007' into 7.
    """
    types_by_column: dict[str, set[DataType]] = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            types_by_column[field.name].add(field.dataType)
    aligned_dfs = [
        df.select(
            [
                _cast_to_common_type(field, types_by_column[field.name])
                for field in df.schema
            ]
        )
        for df in dfs
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), aligned_dfs
    )


def _cast_to_common_type(field: StructField, observed_types: set[DataType]) -> Column:
    column = F.col(quoted(field.name))
    if len({dtype.simpleString() for dtype in observed_types}) == 1:
        return column
    if all(isinstance(dtype, IntegralType) for dtype in observed_types):
        column = column.cast("bigint")
    elif all(isinstance(dtype, NumericType) for dtype in observed_types):
        column = column.cast("double")
    elif isinstance(field.dataType, ArrayType):
        column = F.to_json(column)
    else:
        column = column.cast("string")
    return column.alias(field.name)
