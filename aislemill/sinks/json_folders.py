"""Read and write UTF-8 JSON Lines files, partitioned into one folder per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.functions.json_parsing import STRING_PATTERN
from aislemill.functions.json_values import to_json_with_nulls
from aislemill.session import empty_dataframe
from aislemill.storage import Location

_DIGEST_SEPARATOR = "~"


def safe_folder_name(slug_col: str) -> Column:
    """Return the slug if it is safe on any file system, otherwise a sanitized prefix plus a digest."""
    sanitized_prefix = F.substring(F.regexp_replace(slug_col, r"[^a-z0-9-]", ""), 1, 64)
    hashed_name = F.concat(
        sanitized_prefix,
        F.lit(_DIGEST_SEPARATOR),
        F.substring(F.sha2(slug_col, 256), 1, 32),
    )
    return F.when(
        F.col(slug_col).rlike(r"\A[a-z0-9-]{1,64}\z"), F.col(slug_col)
    ).otherwise(hashed_name)


def write_json_folders(df: DataFrame, path: str, embedded: str | None = None) -> None:
    """Write each row as a JSON object, including null fields, under ``slug=<safe folder name>``.

    The original slug is each line's first field. Dynamic partition overwrite replaces only the
    partitions that receive rows. There is no shuffle: each task writes its own files per partition.

    Args:
        embedded: Name of a column of compact JSON strings, inserted verbatim as the last field.
    """
    line = to_json_with_nulls(
        F.struct(
            "slug", *[name for name in df.columns if name not in ("slug", embedded)]
        )
    )
    if embedded:
        unclosed_json = F.regexp_replace(line, r"\}\z", "")
        line = F.concat(
            unclosed_json,
            F.lit(f',"{embedded}":'),
            F.coalesce(embedded, F.lit("null")),
            F.lit("}"),
        )
    lines = df.select(safe_folder_name("slug").alias("slug"), line.alias("value"))
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("slug").text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each unparsed ``line`` and its ``slug`` from the partitions under ``path``.

    If the slug cannot be parsed from a malformed line, the partition value is used instead.
    """
    if not any(name.startswith("slug=") for name in Location(spark, path).children()):
        return empty_dataframe(spark, "slug STRING, line STRING")
    lines = spark.read.schema("value STRING, slug STRING").text(path)
    first_field = F.regexp_extract("value", rf'\A\{{"slug":{STRING_PATTERN}', 0)
    parsed_slug = F.from_json(F.concat(first_field, F.lit("}")), "slug STRING")["slug"]
    slug = F.coalesce(
        F.when(F.col("slug").contains(_DIGEST_SEPARATOR), parsed_slug), "slug"
    )
    return lines.select(slug.alias("slug"), F.col("value").alias("line"))
