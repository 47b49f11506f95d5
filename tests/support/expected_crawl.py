"""Reference implementations of the jobs that plan, audit and ingest crawls."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

from tests.support import captures
from tests.support.captures import (
    REQUEST_KEY,
    to_compact_json,
    get_nested,
    group_rows,
    get_expected_attempts,
    parse_top_level_categories,
    pick,
    raw_table_name,
)
from tests.support.tables import rows_of

MALFORMED_VERDICTS = ("bad_json", "bad_shape")


def plan_categories(data):
    for rows in group_rows(captures.categories(data), "crawl_id").values():
        included_categories = [row for row in rows if row["kept"]]
        table_name_counts = Counter(
            raw_table_name(row["slug"]).lower() for row in included_categories
        )
        for row in rows:
            table = raw_table_name(row["slug"]) if row["kept"] else None
            yield pick(row, "crawl_id", "category_pos", "feed", "slug", "kept") | {
                "node_id": row["node"].get("NodeId"),
                "description": row["node"].get("Description"),
                "ordinal": table and included_categories.index(row) + 1,
                "table_name": table,
                "collides": table and table_name_counts[table.lower()] > 1,
            }


def category_tree(data):
    def walk(crawl, nodes, parent_positions, parent_slugs):
        for index, node in enumerate(nodes or []):
            slug = node.get(captures.SLUG_KEY[crawl["feed"]])
            positions = [*parent_positions, str(index)]
            path = [*parent_slugs, slug or ""]
            children = node.get(
                "Children" if crawl["feed"] == "bundled" else "catalogGroupView"
            )
            descendants = list(walk(crawl, children, positions, path))
            node_fields = {
                "position": ".".join(positions),
                "depth": len(positions),
                "slug": slug,
                "path": "/".join(path),
            }
            yield from [
                pick(crawl, "crawl_id", **node_fields, descendants=len(descendants)),
                *descendants,
            ]

    return [
        row
        for crawl in rows_of(data, "category_lists")
        for row in walk(crawl, parse_top_level_categories(crawl), [], [])
    ]


def category_changes(data):
    def get_labels_by_slug(crawl):
        slug_key = captures.SLUG_KEY[crawl["feed"]]
        label_key = "name" if crawl["feed"] == "results" else "Description"
        return {
            node[slug_key]: node.get(label_key)
            for node in reversed(parse_top_level_categories(crawl))
            if node.get(slug_key) is not None
        }

    valid_crawls = [
        crawl
        for crawl in rows_of(data, "category_lists")
        if parse_top_level_categories(crawl) is not None
    ]
    valid_crawls.sort(key=lambda crawl: (crawl["fetched_at"], crawl["crawl_id"]))
    for crawls in group_rows(valid_crawls, "feed", "store_id").values():
        for before, after in pairwise(crawls):
            old, new = get_labels_by_slug(before), get_labels_by_slug(after)
            for slug in {slug for slug, _ in old.items() ^ new.items()}:
                yield pick(after, "crawl_id", "feed", "store_id", slug=slug) | {
                    "previous_crawl_id": before["crawl_id"],
                    "change": (
                        "added"
                        if slug not in old
                        else "renamed" if slug in new else "removed"
                    ),
                    "old_label": old.get(slug),
                    "new_label": new.get(slug),
                }


def _get_planned_requests(data, *feeds):
    included_categories = [
        row for row in captures.categories(data) if row["kept"] and row["feed"] in feeds
    ]
    return [
        (category, response)
        for category in included_categories
        for response in get_expected_attempts(data, category)
    ]


def plan_bundled_requests(data):
    for category, response in _get_planned_requests(data, "bundled"):
        node = category["node"]
        url_json = to_compact_json(f"/shop/browse/{category['slug']}")
        payload = (
            f'{{"categoryId":{to_compact_json(node.get("NodeId"))},"pageNumber":{response["page"] or 1},'
            f'"pageSize":24,"sortType":"CUPAsc","url":{url_json},"location":{url_json},'
            f'"formatObject":{to_compact_json(to_compact_json({"name": node.get("Description")}))},"isSpecial":null,'
            '"isBundle":false,"isMobile":false,"filters":[],"token":"","enableGp":false,'
            '"isHideUnavailableProducts":false}'
        )
        yield pick(
            category,
            "crawl_id",
            "category_pos",
            "slug",
            page=response["page"],
            payload=payload,
        )


def plan_results_requests(data):
    for category, response in _get_planned_requests(data, "results"):
        slug, page = category["slug"], response["page"]
        url = f"https://results.example/browse/{slug}.json?{f'page={page}&' if page else ''}slug={slug}"
        page_count = len(get_expected_attempts(data, category)) - 1
        yield pick(
            category,
            "crawl_id",
            "category_pos",
            "slug",
            page=page,
            page_count=page_count,
            url=url,
        )


def plan_template_requests(data):
    templates = group_rows(captures.templates(data), "store_id", "slug")
    for count_page in captures.counts(data):
        for template in (
            templates[count_page["store_id"], count_page["slug"]]
            if count_page["feed"] == "bundled"
            else []
        ):
            for page in range(1, count_page["page_count"] + 1):
                body = template["body"] | {"pageNumber": page}
                request = {
                    "page": page,
                    "key_count": len(body),
                    "payload": to_compact_json(body),
                }
                yield pick(
                    template,
                    "store_id",
                    "template_pos",
                    "slug",
                    crawl_id=count_page["crawl_id"],
                    **request,
                )


def limit_templates(data):
    return [
        pick(
            row,
            "store_id",
            "template_pos",
            "templates",
            "slug",
            category_id=get_nested(row["body"], "categoryId"),
        )
        for row in captures.templates(data)
        if row["template_pos"] == 0
    ]


def replay_page_fetch(data):
    attempts_by_request = group_rows(captures.responses(data), "feed", *REQUEST_KEY)
    for category, response in _get_planned_requests(data, *captures.FEEDS):
        attempts = attempts_by_request[
            category["feed"], category["crawl_id"], category["slug"], response["page"]
        ]
        yield pick(
            category, "crawl_id", "category_pos", "feed", "slug", page=response["page"]
        ) | {
            "method": "POST" if category["feed"] == "bundled" else "GET",
            "attempts": len({attempt["response_id"] for attempt in attempts}),
            "response_id": response.get("response_id"),
            "status": response.get("status"),
            "body_bytes": (
                None if response.get("body") is None else len(response["body"].encode())
            ),
            "refetch": response["verdict"] != "ok",
        }


def validate_responses(data):
    final_keys = {
        (row["feed"], row["response_id"]) for row in captures.finals(data).values()
    }
    for key, rows in group_rows(
        captures.responses(data), "feed", "response_id"
    ).items():
        yield pick(
            rows[0],
            "feed",
            "response_id",
            *REQUEST_KEY,
            "verdict",
            copies=len(rows),
            is_final=key in final_keys,
        )


def crawl_completeness(data):
    response_groups = group_rows(
        captures.finals(data).values(), "feed", "crawl_id", "slug", "verdict"
    )
    for count_page in captures.counts(data):
        pages = get_expected_attempts(data, count_page)[1:]
        missing_pages = [page["page"] for page in pages if page["verdict"] != "ok"]
        record_count = sum(len(page["records"]) for page in pages)
        totals = {page["total"] for page in pages if page["verdict"] == "ok"}
        valid_pages = response_groups[
            count_page["feed"], count_page["crawl_id"], count_page["slug"], "ok"
        ]
        yield pick(
            count_page,
            "feed",
            "crawl_id",
            "slug",
            "total",
            missing_pages=missing_pages,
            records=record_count,
        ) | {
            "expected_pages": len(pages),
            "extra_pages": sum(page["page"] > len(pages) for page in valid_pages),
            "total_moved": bool(totals - {None, count_page["total"]}),
            "complete": not missing_pages and record_count == count_page["total"],
        }


def skipped_categories(data):
    included_categories = [row for row in captures.categories(data) if row["kept"]]
    for category, *_ in group_rows(included_categories, "crawl_id", "slug").values():
        count_page, *pages = get_expected_attempts(data, category)
        total = count_page["total"] if count_page["verdict"] == "ok" else None
        reason = (
            "no_products"
            if any(page["verdict"] == "ok" for page in pages)
            else "pages_lost"
        )
        reason = "no_count" if total is None else "empty" if total <= 0 else reason
        if not any(page["products"] for page in pages):
            yield pick(category, "crawl_id", "slug", "feed", total=total, reason=reason)


def paging_duplicates(data):
    def get_product_key(row):
        return captures.cast_or_none(
            row["record"].get("Stockcode" if row["feed"] == "bundled" else "id"), int
        )

    products = captures.records(data, *captures.FEEDS, part="products")
    for (*_, product_key), rows in group_rows(
        products, "feed", "crawl_id", "slug", get_product_key
    ).items():
        pages = [row["page"] for row in rows]
        duplicate_stats = {
            "copies": len(rows),
            "first_page": min(pages),
            "last_page": max(pages),
        }
        if product_key is not None and len(rows) > 1:
            yield pick(
                rows[0],
                "feed",
                "crawl_id",
                "slug",
                product_key=product_key,
                **duplicate_stats,
            )


def stream_category_ready(data):
    valid_responses = [
        row
        for row in captures.responses(data)
        if row["feed"] == "bundled" and row["verdict"] == "ok"
    ]
    valid_responses.sort(
        key=lambda row: (row["received_at"], row["response_id"]), reverse=True
    )
    earliest_by_request = {
        (row["crawl_id"], row["slug"], row["page"]): row for row in valid_responses
    }
    for count_page in (row for row in earliest_by_request.values() if row["page"] == 0):
        pages = [
            earliest_by_request.get((count_page["crawl_id"], count_page["slug"], page))
            for page in range(count_page["page_count"] + 1)
        ]
        yield pick(
            count_page, "crawl_id", "slug", expected_pages=count_page["page_count"]
        ) | {
            "arrived_pages": sum(map(bool, pages[1:])),
            "ready_at": (
                max(page["received_at"] for page in pages) if all(pages) else None
            ),
        }


def get_feed_loads(data, feed):
    """Return a feed's manifest rows, each with its ``products`` and its crawl's ``fetched_at``."""
    categories_by_crawl = group_rows(plan_categories(data), "crawl_id")
    rows = []
    for crawl in (
        crawl for crawl in rows_of(data, "category_lists") if crawl["feed"] == feed
    ):
        categories = categories_by_crawl[crawl["crawl_id"],]
        pages_by_table = {
            row["table_name"]: get_expected_attempts(data, row)
            for row in categories
            if row["kept"]
        }
        failed = (
            (crawl["status"] == 200 and parse_top_level_categories(crawl) is None)
            or any(row["slug"] is None or row["collides"] for row in categories)
            or any(
                page["verdict"] in MALFORMED_VERDICTS
                for pages in pages_by_table.values()
                for page in pages
            )
            or (
                feed == "bundled"
                and any(
                    pages[0]["verdict"] != "ok" for pages in pages_by_table.values()
                )
            )
        )
        products_by_table = {
            table: [row for page in pages for row in page["products"]]
            for table, pages in pages_by_table.items()
        }
        loaded_tables = {
            table: products
            for table, products in products_by_table.items()
            if products and not failed
        }
        run = pick(
            crawl,
            "crawl_id",
            "store_id",
            "fetched_at",
            run_status="Error" if failed else "Completed",
        )
        for table, products in (loaded_tables or {"": []}).items():
            counts = {
                "pages": len({row["page"] for row in products}),
                "row_count": len(products),
            }
            rows.append(
                {
                    **run,
                    **counts,
                    "table_name": table,
                    "is_current": False,
                    "products": products,
                }
            )
    for (_, table), table_loads in group_rows(
        rows, "store_id", lambda row: row["table_name"].lower()
    ).items():
        max(table_loads, key=lambda row: (row["fetched_at"], row["crawl_id"]))[
            "is_current"
        ] = bool(table)
    return rows


def manifest(data, feed):
    columns = (
        "crawl_id",
        "table_name",
        "store_id",
        "run_status",
        "pages",
        "row_count",
        "is_current",
    )
    return [pick(load, *columns) for load in get_feed_loads(data, feed)]


def ingest_all_feeds(data):
    for feed in captures.FEEDS:
        max_run_id = max(
            (row["run_id"] for row in rows_of(data, "run_logs") if row["feed"] == feed),
            default=0,
        )
        runs = sorted(
            group_rows(
                get_feed_loads(data, feed), "fetched_at", "crawl_id", "run_status"
            )
        )
        for run_id, (_, crawl_id, run_status) in enumerate(runs, start=max_run_id + 1):
            run = {"feed": feed, "run_id": run_id, "crawl_id": crawl_id}
            yield {**run, "run_status": "Started", "has_text": False}
            yield {**run, "run_status": run_status, "has_text": True}
