"""Request template files: JSON arrays of request bodies, one file per store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.functions.json_values import elements, get_strict_string
from aislemill.functions.naming import slug_from_url
from aislemill.operators.evaluation import with_columns_evaluated_once, with_parsed_json


def read_template_files(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 files named ``<store_id>.json`` into the schema of the request_templates table."""
    files_df = spark.read.text(path, wholetext=True, pathGlobFilter="*.json")
    return files_df.selectExpr(
        "cast(substring_index(_metadata.file_name, '.', 1) AS BIGINT) AS store_id",
        "value AS content",
    )


def _parsed(files_df: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        with_parsed_json(files_df, "content", "document"), bodies=elements("document")
    )


def scan_templates(files_df: DataFrame, limit: int | None = None) -> DataFrame:
    """Explode each valid file into one row per ``template``, optionally only the first ``limit``.

    Also returns ``template_pos``, the file's total number of ``templates``, and ``slug``, taken from
    the end of the template's URL. The slug is null if the URL is missing or not a string.
    """
    bodies = F.col("bodies") if limit is None else F.slice("bodies", 1, limit)
    counted_df = _parsed(files_df).withColumn("templates", F.array_size("bodies"))
    templates = counted_df.select(
        "store_id", "templates", F.posexplode(bodies).alias("template_pos", "template")
    )
    return with_columns_evaluated_once(
        templates, slug=slug_from_url(get_strict_string("template", "$.url"))
    )


def find_unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return the files that aren't a JSON array, with a ``verdict`` of bad_json or bad_shape."""
    verdict_sql = "if(document IS NULL, 'bad_json', 'bad_shape') AS verdict"
    return (
        _parsed(files_df)
        .where("bodies IS NULL")
        .selectExpr("store_id", verdict_sql, "content")
    )
