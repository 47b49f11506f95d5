"""Helpers for building small test corpora. All words, pages and labels are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from aislemill.llm.batches import arrow_schema
from aislemill.sources.tables import table_path
from tests.support.compare import assert_same_rows

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "one",
    "One  two\tthree\n\nfour ",
    "\nsame\nsame\n \n \nsame\r\n",
    "naïve İstanbul ΟΔΟΣ e\u0301 \u0301 東京タワー 🌶 \u00a0 \u2003 x\u0085y \x00 \x1c",
    "it's <|endoftext|> a <s> <|startoftext|>b ▁ ▁x 12 345",
    "# * $ % & | < > " * 9,
    "a" * 300,
    "la " * 100,
    "x" + " " * 70 + "y",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic random text that shares no passage with text from other seeds."""
    rng = Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "other") -> str:
    """Replace the words at the given positions with placeholders prefixed by `mark`."""
    return " ".join(
        f"{mark}{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def frame(spark: SparkSession, table_name: str, rows) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[table_name], rows))


def write_corpus(data_dir: Path, extra_columns: tuple[str, ...] = (), **tables) -> str:
    """Write every corpus table to Parquet from row tuples. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = _to_arrow_table(schema, tables.get(name, []))
        for column in extra_columns:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, table_path(data_dir, name))
    return str(data_dir)


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame matches the DuckDB query result, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        expected = connection.sql(query)
        rows = [dict(zip(expected.columns, row)) for row in expected.fetchall()]
        assert_same_rows(result_df.select(*expected.columns), rows)


def _to_arrow_table(schema: str, rows) -> pa.Table:
    pa_schema = arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
