"""Builders for small bundled-feed crawls, used by single-scenario tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path

from tests.support.tables import write_tables


def page_body(*products: dict, total: int | None = None) -> str:
    total = len(products) if total is None else total
    return json.dumps(
        {"TotalRecordCount": total, "Bundles": [{"Products": list(products)}]}
    )


def build_raw_page_body(*products: str) -> str:
    """Build a page body from raw JSON product strings, preserving their exact formatting."""
    return f'{{"TotalRecordCount": {len(products)}, "Bundles": [{{"Products": [{", ".join(products)}]}}]}}'


def build_category_list_body(*slugs: str) -> str:
    nodes = [
        {"NodeId": f"n-{slug}", "UrlFriendlyName": slug, "Description": slug}
        for slug in slugs
    ]
    return json.dumps({"ListTopLevelPiesCategories": {"Categories": nodes}})


def write_crawls(data_dir: Path, *crawls: tuple[int, int, dict[str, str]]) -> str:
    """Write input tables for crawls given as (crawl_id, store_id, {slug: body of its only page}).

    A higher crawl_id gets a later timestamp. Each store's templates list the slugs of its last crawl.
    """
    category_lists, pages, templates = [], [], {}
    for crawl_id, store_id, bodies in crawls:
        fetched_at = datetime(2026, 4, 1) + timedelta(hours=crawl_id)
        crawl = {
            "crawl_id": crawl_id,
            "store_id": store_id,
            "fetched_at": fetched_at,
            "status": 200,
        }
        category_lists.append(
            {**crawl, "feed": "bundled", "body": build_category_list_body(*bodies)}
        )
        templates[store_id] = {
            "store_id": store_id,
            "content": json.dumps([{"url": slug} for slug in bodies]),
        }
        for slug, body in bodies.items():
            for page in (0, 1):
                response = {
                    "response_id": 1000 * crawl_id + len(pages),
                    "received_at": fetched_at,
                    "body": body,
                }
                pages.append({**crawl, "slug": slug, "page": page, **response})
    return write_tables(
        data_dir,
        category_lists=category_lists,
        bundled_pages=pages,
        request_templates=[*templates.values()],
    )
