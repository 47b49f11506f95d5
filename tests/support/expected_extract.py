"""Reference implementations of the jobs that extract records from pages."""

from __future__ import annotations

import json
from collections import Counter
from itertools import pairwise

from aislemill.functions.naming import abbreviate_name
from tests.support import captures
from tests.support.captures import (
    POSITION_KEY,
    REQUEST_KEY,
    to_compact_json,
    get_nested,
    group_rows,
    kind_of,
    iter_leaf_fields,
    cast_or_none,
    pick,
)
from tests.support.expected_crawl import MALFORMED_VERDICTS


def _text(value):
    return value if value is None or isinstance(value, str) else to_compact_json(value)


def _extract_barcodes(record):
    barcode = record.get("Barcode")
    return [
        _text(code) for code in (barcode if isinstance(barcode, list) else [barcode])
    ]


def bundled_product(row):
    get_field = row["record"].get
    return pick(row, *POSITION_KEY, "store_id") | {
        "stockcode": cast_or_none(get_field("Stockcode"), int),
        "barcode": next(iter(_extract_barcodes(row["record"])), None),
        "name": get_field("Name"),
        "brand": get_field("Brand"),
        "instore_price": cast_or_none(get_field("InstorePrice"), float, int),
        "instore_was_price": cast_or_none(get_field("InstoreWasPrice"), float, int),
        "instore_has_cup_price": cast_or_none(get_field("InstoreHasCupPrice"), bool),
        "instore_cup_string": get_field("InstoreCupString"),
        "unit": get_field("Unit"),
        "package_size": get_field("PackageSize"),
        "details_image_paths": cast_or_none(get_field("DetailsImagePaths"), list),
    }


def scan_products_bundled(data):
    return map(bundled_product, captures.records(data, "bundled"))


def results_product(row):
    record = row["record"]
    return pick(row, *REQUEST_KEY, "item_pos", "store_id") | {
        "product_id": cast_or_none(record.get("id"), int),
        **{name: record.get(name) for name in ("gtin", "name", "brand")},
        "package_size": record.get("size"),
        "price": cast_or_none(get_nested(record, "pricing", "now"), float, int),
        "was_price": cast_or_none(get_nested(record, "pricing", "was"), float, int),
        "unit_price": cast_or_none(
            get_nested(record, "pricing", "unit", "price"), float, int
        ),
    }


def scan_products_results(data):
    return map(results_product, captures.records(data, "results", part="products"))


def canonical_catalog(data):
    for raw_row, row in zip(
        captures.records(data, "bundled"), scan_products_bundled(data)
    ):
        cup_price = row["instore_cup_string"] if row["instore_has_cup_price"] else None
        yield pick(row, *POSITION_KEY, "name", store="bundled", is_available=True) | {
            "id": f"w{row['stockcode']}-{row['barcode']}".replace(" ", ""),
            "brand": " ".join(
                word[0].upper() + word[1:].lower()
                for word in (row["brand"] or "").split()
            ),
            "price": row["instore_price"],
            "org_price": row["instore_was_price"],
            "category_ids": [{"lunch-box": "household"}.get(row["slug"], row["slug"])],
            "image_path": next(iter(row["details_image_paths"] or []), None),
            "cup_price": cup_price and cup_price.lower(),
            **{
                name: row[name] and row[name].lower()
                for name in ("unit", "package_size")
            },
            "barcode": _extract_barcodes(raw_row["record"]),
            "locations": ["vic", "nsw", "qld", "wa", "sa", "tas", "nt", "act"],
        }


def _flatten_records(data, *feeds):
    rows = captures.records(data, *feeds)
    return [
        {**row, "path": path, "value": value}
        for row in rows
        for path, value in iter_leaf_fields(row["record"])
    ]


def flatten_records(data):
    for row in _flatten_records(data, "bundled"):
        value, kind = row["value"], kind_of(row["value"])
        yield pick(row, *POSITION_KEY, "path", kind=kind) | {
            "text_value": _text(value) if kind in ("string", "boolean") else None,
            "number_value": cast_or_none(value, float, int),
            "array_length": len(value) if kind == "array" else None,
            "array_json": to_compact_json(value) if kind == "array" else None,
        }


def infer_column_type(values):
    kind, *other_kinds = set(map(kind_of, values))
    if kind == "number" and not other_kinds:
        return (
            "bigint"
            if all(value % 1 == 0 and -(2**63) <= value < 2**63 for value in values)
            else "double"
        )
    return "string" if other_kinds else kind


def infer_table_schemas(data):
    record_counts = Counter(
        (row["feed"], row["slug"]) for row in captures.records(data, *captures.FEEDS)
    )
    for (feed, slug, _), rows in group_rows(
        _flatten_records(data, *captures.FEEDS), "feed", "slug", "path"
    ).items():
        values = [row["value"] for row in rows]
        type_info = {
            "column_type": infer_column_type(values),
            "mixed": len(set(map(kind_of, values))) > 1,
        }
        counts = {
            "filled": len(group_rows(rows, *POSITION_KEY)),
            "records": record_counts[feed, slug],
        }
        yield pick(rows[0], "feed", "slug", "path", **type_info, **counts)


def abbreviate_columns(data):
    short_names = {
        (row["slug"], row["path"]): abbreviate_name(row["path"])
        for row in _flatten_records(data, "bundled")
    }
    name_counts = Counter(
        (slug, name.lower()) for (slug, _), name in short_names.items()
    )
    for (slug, path), name in short_names.items():
        flags = {
            "collides": name_counts[slug, name.lower()] > 1,
            "too_long": len(name.encode()) > 63,
        }
        yield {"slug": slug, "path": path, "short_name": name, **flags}


def schema_drift(data):
    def get_fetch_date(row):
        return row["fetched_at"].date()

    for feed in captures.FEEDS:
        rows_by_day_and_path = group_rows(
            _flatten_records(data, feed), get_fetch_date, "path"
        )
        kinds = {
            key: ",".join(sorted({kind_of(row["value"]) for row in rows}))
            for key, rows in rows_by_day_and_path.items()
        }
        for previous_day, day in pairwise(
            sorted(set(map(get_fetch_date, captures.records(data, feed))))
        ):
            for path in {path for _, path in kinds}:
                old = kinds.get((previous_day, path))
                new = kinds.get((day, path))
                field = {
                    "feed": feed,
                    "day": day,
                    "path": path,
                    "records": len(
                        group_rows(rows_by_day_and_path[day, path], *POSITION_KEY)
                    ),
                }
                change = "retyped" if old and new else "added" if new else "removed"
                if old != new:
                    yield {
                        **field,
                        "change": change,
                        "old_kinds": old,
                        "new_kinds": new,
                    }


def union_drifting_pages(data):
    for row in captures.records(data, "bundled"):
        get_field = dict(iter_leaf_fields(row["record"])).get
        yield pick(row, *POSITION_KEY) | {
            "display_position": cast_or_none(get_field("DisplayPosition"), int, float),
            "minimum_order_value": get_field("Delivery.MinimumOrderValue"),
            "stars": cast_or_none(
                get_field("AdditionalAttributes.Nutrition.Stars"), float, int
            ),
            "supply_limit": _text(get_field("SupplyLimit")),
            "clothing_size": _text(
                get_field("AdditionalAttributes.ChildrensClothingSize")
            ),
        }


def dump_bundles(data):
    template_keys = {
        ("bundled", row["store_id"], row["slug"]) for row in captures.templates(data)
    }
    for count_page in captures.counts(data):
        pages = captures.get_expected_attempts(data, count_page)[1:]
        has_malformed_page = any(
            page["verdict"] in MALFORMED_VERDICTS for page in pages
        )
        if (
            has_malformed_page
            or (count_page["feed"], count_page["store_id"], count_page["slug"])
            not in template_keys
        ):
            continue
        for page in pages:
            for position, bundle in enumerate(
                page["bundles"] if page["verdict"] == "ok" else []
            ):
                summary = {
                    "layout": bundle.get("Layout"),
                    "products": len(bundle["Products"] or []),
                }
                yield pick(
                    page,
                    *REQUEST_KEY,
                    bundle_pos=position,
                    **summary,
                    bundle=to_compact_json(bundle),
                )


def reload_bundle_dump(data):
    for bundles in group_rows(dump_bundles(data), "crawl_id", "slug").values():
        records = [
            record
            for row in bundles
            for record in json.loads(row["bundle"])["Products"] or []
        ]
        prices = {
            cast_or_none(record.get("InstorePrice"), float, int) for record in records
        } - {None}
        yield pick(
            bundles[0], "crawl_id", "slug", bundles=len(bundles), products=len(records)
        ) | {
            "empty_bundles": sum(row["products"] == 0 for row in bundles),
            "stockcodes": len(
                {cast_or_none(record.get("Stockcode"), int) for record in records}
                - {None}
            ),
            "lowest_price": min(prices, default=None),
            "highest_price": max(prices, default=None),
        }


def stream_ingest_bundled(data):
    columns = *POSITION_KEY, "store_id", "stockcode", "name", "instore_price"
    return [pick(row, *columns) for row in scan_products_bundled(data)]


def stream_current_prices(data):
    products = [
        row
        for page in captures.responses(data)
        if page["feed"] == "results"
        for row in page["products"]
    ]
    parsed_products = [row | results_product(row) for row in products]
    price_observations = [
        row
        for row in parsed_products
        if row["product_id"] is not None and (row["price"] or 0) > 0
    ]
    price_observations.sort(
        key=lambda row: (row["fetched_at"], row["response_id"], row["item_pos"])
    )
    for rows in group_rows(price_observations, "store_id", "product_id").values():
        yield pick(
            rows[-1],
            "store_id",
            "product_id",
            "price",
            "was_price",
            "fetched_at",
            "response_id",
        )
