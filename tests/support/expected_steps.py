"""Brute-force reference implementations of the individual steps that parse JSON."""

from __future__ import annotations

from tests.support import captures, expected_crawl, expected_extract
from tests.support.captures import (
    REQUEST_KEY,
    to_compact_json,
    group_rows,
    pick,
    raw_table_name,
)

CATEGORY_COLUMNS = ("crawl_id", "category_pos", "slug")
TEMPLATE_COLUMNS = ("store_id", "template_pos")


def _slug_to_name(slug):
    return raw_table_name(slug).removeprefix("raw_").removesuffix("Products")


def scan_categories_bundled(data):
    categories = expected_crawl.plan_categories(data)
    return [
        pick(row, *CATEGORY_COLUMNS, "node_id", "description")
        for row in categories
        if row["feed"] == "bundled"
    ]


def scan_categories_results(data):
    categories = captures.categories(data)
    return [
        pick(row, *CATEGORY_COLUMNS, name=row["node"].get("name"))
        for row in categories
        if row["feed"] == "results"
    ]


def exclude_categories(data):
    return [
        pick(row, *CATEGORY_COLUMNS, "feed")
        for row in captures.categories(data)
        if row["kept"]
    ]


def category_ordinal(data):
    return [
        pick(row, *CATEGORY_COLUMNS, "ordinal")
        for row in expected_crawl.plan_categories(data)
        if row["kept"]
    ]


def category_name(data):
    for (feed, slug), rows in group_rows(
        exclude_categories(data), "feed", "slug"
    ).items():
        yield {
            "feed": feed,
            "slug": slug,
            "category_name": _slug_to_name(slug),
            "listings": len(rows),
        }


def table_name(data):
    return [
        pick(row, "feed", "slug", table_name=raw_table_name(row["slug"]))
        for row in category_name(data)
    ]


def post_payload(data):
    return [
        pick(row, *CATEGORY_COLUMNS, "payload")
        for row in expected_crawl.plan_bundled_requests(data)
        if not row["page"]
    ]


def page_url(data):
    return [
        pick(row, *CATEGORY_COLUMNS, "url")
        for row in expected_crawl.plan_results_requests(data)
        if not row["page"]
    ]


def page_count(data):
    return [
        pick(row, "feed", "crawl_id", "slug", "total", "page_count")
        for row in captures.counts(data)
    ]


def expand_pages(data):
    for row in captures.counts(data):
        yield from (
            pick(row, "feed", "crawl_id", "slug", page=page + 1)
            for page in range(row["page_count"])
        )


def scan_request_templates(data):
    return [
        pick(row, *TEMPLATE_COLUMNS, payload=to_compact_json(row["body"]))
        for row in captures.templates(data)
    ]


def slug_from_url(data):
    return [pick(row, *TEMPLATE_COLUMNS, "slug") for row in captures.templates(data)]


def set_page_number(data):
    for row in captures.templates(data):
        body = row["body"]
        yield pick(
            row,
            *TEMPLATE_COLUMNS,
            payload=(
                to_compact_json(body | {"pageNumber": 1})
                if isinstance(body, dict)
                else None
            ),
        )


def scan_bundles_raw(data):
    for page in captures.finals(data).values():
        if page["feed"] == "bundled" and page["verdict"] == "ok" and page["page"] > 0:
            for position, bundle in enumerate(page["bundles"]):
                yield pick(
                    page,
                    *REQUEST_KEY,
                    bundle_pos=position,
                    bundle=to_compact_json(bundle),
                )


def export_category_json(data):
    bundles_by_slug = group_rows(scan_bundles_raw(data), "slug")
    return [
        {"slug": slug, "bundles": len(rows)}
        for (slug,), rows in bundles_by_slug.items()
    ]


def filter_product_rows(data):
    products = captures.records(data, "results", part="products")
    return [
        pick(row, *REQUEST_KEY, "item_pos", record=to_compact_json(row["record"]))
        for row in products
    ]


def attach_category(data):
    categories_by_key = group_rows(
        expected_crawl.plan_categories(data), "kept", "feed", "crawl_id", "slug"
    )
    for row in expected_extract.scan_products_bundled(data):
        for category in categories_by_key[
            True, "bundled", row["crawl_id"], row["slug"]
        ][:1]:
            category_fields = {
                "description": category["description"],
                "category_name": _slug_to_name(row["slug"]),
            }
            yield pick(row, *captures.POSITION_KEY, "stockcode", **category_fields)


def skip_empty_categories(data):
    key_columns = "feed", "crawl_id", "slug"
    products_by_key = group_rows(
        captures.records(data, *captures.FEEDS, part="products"), *key_columns
    )
    return [
        dict(zip(key_columns, key))
        for key in group_rows(exclude_categories(data), *key_columns).keys()
        & products_by_key.keys()
    ]


def canonical_product(data):
    return expected_extract.canonical_catalog(data)
