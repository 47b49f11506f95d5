"""Input tables, read from ``<data_dir>/<name>.parquet`` with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PAGES_SCHEMA = """
    response_id BIGINT, crawl_id BIGINT, store_id BIGINT, slug STRING, page INT, status INT,
    body STRING, fetched_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"""

_LISTING_SCHEMA = """
    record_id BIGINT, run_id BIGINT, store_id BIGINT, run_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ,
    slug STRING, page INT"""

SCHEMAS = {
    "category_lists": """
        crawl_id BIGINT, feed STRING, store_id BIGINT, fetched_at TIMESTAMP_NTZ, status INT,
        body STRING""",
    "bundled_pages": _PAGES_SCHEMA,
    "results_pages": _PAGES_SCHEMA,
    "request_templates": "store_id BIGINT, content STRING",
    "run_logs": """
        run_id BIGINT, feed STRING, run_timestamp TIMESTAMP_NTZ, run_status STRING,
        run_config STRING, run_log STRING""",
    "bundled_products": f"""{_LISTING_SCHEMA},
        stockcode BIGINT, barcode STRING, name STRING, brand STRING, instore_price DOUBLE,
        instore_was_price DOUBLE, instore_has_cup_price BOOLEAN, instore_cup_string STRING,
        unit STRING, package_size STRING, details_image_paths ARRAY<STRING>,
        additional_attributes STRUCT<maximum_size: BIGINT, display_value: STRING>""",
    "results_products": f"""{_LISTING_SCHEMA},
        product_id BIGINT, gtin STRING, name STRING, brand STRING, package_size STRING,
        pricing STRUCT<
            now: DOUBLE, was: DOUBLE,
            unit: STRUCT<quantity: BIGINT, measure: STRING, price: DOUBLE>>""",
    "match_labels": "label_id BIGINT, stockcode BIGINT, product_id BIGINT, is_match BOOLEAN",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, which may be a single file or a directory of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
