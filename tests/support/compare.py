"""Helpers for comparing results regardless of row order and within a floating-point tolerance."""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Iterable
from fractions import Fraction

from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = df.select(*columns or ["*"]).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(
    df: DataFrame, expected: Iterable[dict], json_columns: Collection[str] = ()
) -> None:
    """Assert that ``df`` has exactly the expected rows. ``json_columns`` are compared as parsed JSON."""
    columns, expected = sorted(df.columns), list(expected)
    assert all(sorted(row) == columns for row in expected), (
        columns,
        sorted(expected[0]),
    )

    def normalize_and_sort(rows: list[dict]) -> list[list]:
        normalized_rows = [
            [_normalize_json(row[c]) if c in json_columns else row[c] for c in columns]
            for row in rows
        ]
        return sorted(normalized_rows, key=_sort_key)

    actual_rows = normalize_and_sort(df.toArrow().to_pylist())
    expected_rows = normalize_and_sort(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{columns}\n got {actual_row}\nwant {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_json(text: str | None) -> str | None:
    return text and json.dumps(
        json.loads(
            text, parse_int=_parse_exact_number, parse_float=_parse_exact_number
        ),
        sort_keys=True,
    )


def _parse_exact_number(number: str) -> dict[str, str]:
    return {"exactly": str(Fraction(number))}


def _sort_key(row: Iterable) -> tuple:
    cell_keys = [
        (cell is not None, repr(cell) if isinstance(cell, list) else cell)
        for cell in row
    ]
    float_keys = [
        (math.isnan(cell), f"{cell + 0.0:024.8f}")
        for _, cell in cell_keys
        if isinstance(cell, float)
    ]
    return [
        (is_not_null, 0 if isinstance(cell, float) else cell)
        for is_not_null, cell in cell_keys
    ], float_keys


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted
