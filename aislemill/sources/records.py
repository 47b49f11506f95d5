"""Extract records from valid pages, as schemaless JSON or typed by a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislemill.feeds import BUNDLED_FEED, RESULTS_FEED, Feed
from aislemill.functions.json_parsing import (
    STRING_PATTERN,
    parse_deep_json_sql,
    whole_text,
)
from aislemill.functions.json_values import variant_to_string_sql, strict_cast_sql
from aislemill.operators.evaluation import with_columns_evaluated_once
from aislemill.sources.responses import is_product, record_lists

# Record schema used for flattening: maps each top-level key to its JSON value.
UNTYPED_RECORD_SCHEMA = "map<string, variant>"

# SQL expression that extracts _type from a record parsed as a variant.
RECORD_TYPE_SQL = "try_variant_get(record, '$._type', 'string')"

# A cast would coerce numeric strings to numbers, so such fields stay VARIANT until their JSON type is checked.
BUNDLED_RECORD_SCHEMA = """STRUCT<
    Stockcode: VARIANT, Barcode: VARIANT, Name: STRING, Brand: STRING, InstorePrice: VARIANT,
    InstoreWasPrice: VARIANT, InstoreHasCupPrice: VARIANT, InstoreCupString: STRING, Unit: STRING,
    PackageSize: STRING, DetailsImagePaths: ARRAY<STRING>,
    AdditionalAttributes: STRUCT<MaximumSize: VARIANT, Display_Value: STRING>>"""

RESULTS_RECORD_SCHEMA = """STRUCT<
    _type: STRING, id: VARIANT, gtin: VARIANT, name: STRING, brand: STRING, size: STRING,
    pricing: STRUCT<
        now: VARIANT, was: VARIANT, unit: STRUCT<quantity: VARIANT, measure: STRING, price: VARIANT>>>"""

# The first pattern detects numbers that may lose precision as doubles; the second matches through the next number.
_LONG_NUMBER_PATTERN = r"[0-9](?:[0-9.]{16}|[eE][-+]?[0-9]++\s*+[,\]}])"
_NEXT_NUMBER_PATTERN = rf'\G((?:{STRING_PATTERN}|[^"0-9-]++)*+)([-+.0-9eE]++)'

# Marks a number that is temporarily encoded as a string. Random, to avoid clashing with feed data.
_QUOTED_NUMBER_PREFIX = "number-6f1d0c52a9e34b87:"


def _page_columns(pages_df: DataFrame) -> list[str]:
    return [
        name for name in pages_df.columns if name not in ("status", "body", "document")
    ]


def scan_records(
    pages_df: DataFrame,
    feed: Feed,
    record_type: str = "variant",
    keep_empty: bool = False,
) -> DataFrame:
    """Explode parsed pages into one row per ``record``, including ads, with ``bundle_pos`` and ``item_pos``.

    With ``keep_empty``, a page or bundle without records produces one row with a null record.
    """
    passthrough_cols = _page_columns(pages_df)
    explode = F.posexplode_outer if keep_empty else F.posexplode
    bundles_df = pages_df.select(
        *passthrough_cols,
        explode(record_lists(feed, record_type)).alias("bundle_pos", "_records"),
    )
    return bundles_df.select(
        *passthrough_cols, "bundle_pos", explode("_records").alias("item_pos", "record")
    )


def scan_bundles(pages_df: DataFrame) -> DataFrame:
    """Explode valid bundled pages into one row per ``bundle``, as compact JSON, with its ``bundle_pos``.

    Spark round-trips fractional numbers through doubles. On pages where that could change a value,
    numbers are quoted during parsing to preserve their source text.
    """
    quoted_body = F.regexp_replace(
        "body", _NEXT_NUMBER_PATTERN, f'$1"{_QUOTED_NUMBER_PREFIX}$2"'
    )
    unquoted_bundle = F.regexp_replace(
        "bundle", f'"{_QUOTED_NUMBER_PREFIX}([^"]*)"', "$1"
    )
    may_lose_precision = F.col("_at_risk")
    df = with_columns_evaluated_once(
        pages_df, _at_risk=F.col("body").rlike(_LONG_NUMBER_PATTERN)
    )
    df = with_columns_evaluated_once(
        df, _text=F.when(may_lose_precision, quoted_body).otherwise(F.col("body"))
    )
    deep_bundles_sql = (
        f"try_variant_get({parse_deep_json_sql('_text')}, '$.Bundles', 'array<string>')"
    )
    deep_bundles = F.transform(F.expr(deep_bundles_sql), whole_text)
    bundles = F.coalesce(
        F.from_json("_text", "Bundles ARRAY<STRING>")["Bundles"], deep_bundles
    )
    df = df.select("*", F.posexplode(bundles).alias("bundle_pos", "bundle"))
    bundle = F.when(may_lose_precision, unquoted_bundle).otherwise(F.col("bundle"))
    return df.select(*_page_columns(pages_df), "bundle_pos", bundle.alias("bundle"))


def bundled_product_columns() -> list[Column]:
    """Return the product columns of a typed bundled ``record``. ``barcodes`` contains all of its barcodes."""
    barcodes_sql = "coalesce(try_variant_get(record.Barcode, '$', 'array<variant>'), array(record.Barcode))"
    attributes_path = "record.AdditionalAttributes"
    column_exprs = {
        "stockcode": strict_cast_sql("record.Stockcode", "BIGINT"),
        "barcode": variant_to_string_sql(f"get({barcodes_sql}, 0)"),
        "name": "record.Name",
        "brand": "record.Brand",
        "instore_price": strict_cast_sql("record.InstorePrice", "DOUBLE"),
        "instore_was_price": strict_cast_sql("record.InstoreWasPrice", "DOUBLE"),
        "instore_has_cup_price": strict_cast_sql(
            "record.InstoreHasCupPrice", "BOOLEAN"
        ),
        "instore_cup_string": "record.InstoreCupString",
        "unit": "record.Unit",
        "package_size": "record.PackageSize",
        "details_image_paths": "record.DetailsImagePaths",
        "barcodes": f"transform({barcodes_sql}, code -> {variant_to_string_sql('code')})",
        "additional_attributes": f"""if({attributes_path} IS NULL, NULL, struct(
            {strict_cast_sql(f"{attributes_path}.MaximumSize", "BIGINT")} AS maximum_size,
            {attributes_path}.Display_Value AS display_value))""",
    }
    return [F.expr(f"{sql} AS {name}") for name, sql in column_exprs.items()]


def bundled_products(pages_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one typed row per product on parsed, valid bundled pages. Values of the wrong type become null."""
    records_df = scan_records(pages_df, BUNDLED_FEED, BUNDLED_RECORD_SCHEMA, keep_empty)
    return records_df.select(
        *_page_columns(pages_df), "bundle_pos", "item_pos", *bundled_product_columns()
    )


def results_products(pages_df: DataFrame) -> DataFrame:
    """Return one typed row per product on parsed, valid results pages. Dropped ads leave gaps in ``item_pos``."""
    price_sql, was_price_sql, unit_price_sql = (
        strict_cast_sql(f"record.pricing.{path}", "DOUBLE")
        for path in ("now", "was", "unit.price")
    )
    unit_sql = f"""if(record.pricing.unit IS NULL, NULL, struct(
        {strict_cast_sql("record.pricing.unit.quantity", "BIGINT")} AS quantity,
        record.pricing.unit.measure AS measure, {unit_price_sql} AS price))"""
    records_df = scan_records(pages_df, RESULTS_FEED, RESULTS_RECORD_SCHEMA)
    return records_df.where(is_product(RESULTS_FEED, "record._type")).selectExpr(
        *_page_columns(pages_df),
        "item_pos",
        f"{strict_cast_sql('record.id', 'BIGINT')} AS product_id",
        f"{variant_to_string_sql('record.gtin')} AS gtin",
        "record.name",
        "record.brand",
        "record.size AS package_size",
        f"{price_sql} AS price",
        f"{was_price_sql} AS was_price",
        f"{unit_price_sql} AS unit_price",
        f"if(record.pricing IS NULL, NULL, struct({price_sql} AS now, {was_price_sql} AS was, {unit_sql} AS unit)) AS pricing",
    )
