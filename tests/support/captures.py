"""Plain Python parsing of the captured JSON, shared by the reference implementations."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import regex

from tests.support.tables import rows_of

FEEDS = ("bundled", "results")
EXCLUDED_SLUGS = {
    "bundled": {"specials", "front-of-store", "mother-s-day"},
    "results": {"dropped-locked", "back-to-school"},
}
SLUG_KEY = {"bundled": "UrlFriendlyName", "results": "seoToken"}
REQUEST_KEY = ("crawl_id", "slug", "page")
POSITION_KEY = (*REQUEST_KEY, "bundle_pos", "item_pos")
MISSING = object()


def pick(row: dict, *columns: str, **more: object) -> dict:
    return {column: row[column] for column in columns} | more


def group_rows(rows: Iterable[dict], *keys: str | Callable) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(key(row) if callable(key) else row[key] for key in keys)].append(
            row
        )
    return groups


def parse_json(text: str | None) -> object:
    """Parse a JSON string, returning MISSING if it is null or invalid. NaN and Infinity count as invalid."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return MISSING


def get_nested(value: object, *keys: str, default: object = None) -> object:
    for key in keys:
        if not isinstance(value, dict) or key not in value:
            return default
        value = value[key]
    return value


def cast_or_none(value: object, *types: type) -> object:
    return types[0](value) if type(value) in types else None


def kind_of(value: object) -> str:
    return {str: "string", bool: "boolean", list: "array"}.get(type(value), "number")


def iter_leaf_fields(record: dict, prefix: str = "") -> Iterator[tuple[str, object]]:
    for key, value in record.items():
        if isinstance(value, dict):
            yield from iter_leaf_fields(value, f"{prefix}{key}.")
        elif value is not None:
            yield prefix + key, value


def to_compact_json(value: object) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def raw_table_name(slug: str) -> str:
    name = regex.sub(
        r"\p{L}+", lambda match: match[0][0].upper() + match[0][1:].lower(), slug
    )
    return f"raw_{regex.sub('[- ]', '', name)}Products"


def parse_top_level_categories(crawl: dict) -> list | None:
    """Return a crawl's top-level categories, or None if its category list is unreadable."""
    paths_by_feed = {
        "bundled": ("ListTopLevelPiesCategories", "Categories"),
        "results": ("catalogGroupView",),
    }
    if crawl["status"] == 200 and crawl["feed"] in paths_by_feed:
        return cast_or_none(
            get_nested(parse_json(crawl["body"]), *paths_by_feed[crawl["feed"]]), list
        )
    return None


@cache
def categories(data_dir: str) -> list[dict]:
    rows = []
    for crawl in rows_of(data_dir, "category_lists"):
        for position, node in enumerate(parse_top_level_categories(crawl) or []):
            slug = node.get(SLUG_KEY[crawl["feed"]])
            is_included = slug is not None and slug not in EXCLUDED_SLUGS[crawl["feed"]]
            rows.append(
                pick(
                    crawl,
                    "crawl_id",
                    "feed",
                    category_pos=position,
                    slug=slug,
                    kept=is_included,
                    node=node,
                )
            )
    return rows


@cache
def templates(data_dir: str) -> list[dict]:
    rows = []
    for file in rows_of(data_dir, "request_templates"):
        bodies = cast_or_none(parse_json(file["content"]), list) or []
        for position, body in enumerate(bodies):
            url = cast_or_none(get_nested(body, "url"), str)
            slug = None if url is None else url.rpartition("/")[2]
            rows.append(
                pick(
                    file,
                    "store_id",
                    template_pos=position,
                    templates=len(bodies),
                    slug=slug,
                    body=body,
                )
            )
    return rows


def _inspect_response(feed: str, response: dict) -> dict:
    document = parse_json(response["body"])
    if feed == "bundled":
        total, bundles = get_nested(document, "TotalRecordCount"), cast_or_none(
            get_nested(document, "Bundles"), list
        )
        item_lists = (
            [MISSING]
            if bundles is None
            else [get_nested(bundle, "Products", default=MISSING) for bundle in bundles]
        )
    else:
        search_results, bundles = (
            get_nested(document, "pageProps", "searchResults"),
            None,
        )
        total, item_lists = get_nested(search_results, "noOfResults"), [
            get_nested(search_results, "results", default=MISSING)
        ]
    has_valid_shape = all(
        items is None or type(items) is list and all(type(i) is dict for i in items)
        for items in item_lists
    )
    total = cast_or_none(total, int)
    if response["status"] != 200:
        verdict = "bad_status"
    elif document is MISSING:
        verdict = "bad_json"
    else:
        verdict = (
            "ok"
            if (total is not None if response["page"] == 0 else has_valid_shape)
            else "bad_shape"
        )
    records = [
        {
            **response,
            "feed": feed,
            "bundle_pos": bundle_pos,
            "item_pos": item_pos,
            "record": record,
        }
        for bundle_pos, items in enumerate(
            item_lists if verdict == "ok" and response["page"] > 0 else []
        )
        for item_pos, record in enumerate(items or [])
    ]
    products = [
        row
        for row in records
        if feed == "bundled" or row["record"].get("_type") == "PRODUCT"
    ]
    page_count = (
        max(0, -(-(total or 0) // (24 if feed == "bundled" else 48)))
        if verdict == "ok"
        else 0
    )
    derived_fields = {
        "verdict": verdict,
        "total": total,
        "page_count": page_count,
        "bundles": bundles,
    }
    return {
        **response,
        **derived_fields,
        "feed": feed,
        "records": records,
        "products": products,
    }


@cache
def responses(data_dir: str) -> list[dict]:
    return [
        _inspect_response(feed, row)
        for feed in FEEDS
        for row in rows_of(data_dir, f"{feed}_pages")
    ]


@cache
def finals(data_dir: str) -> dict[tuple, dict]:
    """Return the final attempt for each request, keyed by feed, crawl_id, slug and page."""
    attempts = group_rows(responses(data_dir), "feed", *REQUEST_KEY)
    return {
        key: max(rows, key=lambda row: row["response_id"])
        for key, rows in attempts.items()
    }


def get_expected_attempts(data_dir: str, category: dict) -> list[dict]:
    """Return the final attempt for a category's count page and for each page implied by its total."""

    def get_final_attempt(page: int) -> dict:
        placeholder = {
            "verdict": "missing",
            "page": page,
            "page_count": 0,
            "records": [],
            "products": [],
        }
        return finals(data_dir).get(
            (category["feed"], category["crawl_id"], category["slug"], page),
            placeholder,
        )

    return [
        get_final_attempt(page)
        for page in range(get_final_attempt(0)["page_count"] + 1)
    ]


def counts(data_dir: str) -> list[dict]:
    return [
        page
        for page in finals(data_dir).values()
        if page["page"] == 0 and page["verdict"] == "ok"
    ]


def records(data_dir: str, *feeds: str, part: str = "records") -> list[dict]:
    return [
        row
        for page in finals(data_dir).values()
        if page["feed"] in feeds
        for row in page[part]
    ]
