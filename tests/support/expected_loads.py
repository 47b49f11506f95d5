"""Reference implementations of the fetch, incremental load, recovery, logging and archive jobs."""

from __future__ import annotations

import math
import re
from datetime import date
from operator import itemgetter
from statistics import fmean

from tests.support import captures, expected_crawl, expected_extract
from tests.support.captures import (
    REQUEST_KEY,
    get_nested,
    group_rows,
    iter_leaf_fields,
    get_expected_attempts,
    pick,
)
from tests.support.tables import rows_of


def _get_run_logs(data, feed):
    return [row for row in rows_of(data, "run_logs") if row["feed"] == feed]


def _group_loads_by_run(data, feed, batch_key=lambda load: 0):
    """Return each crawl's loads, keyed by the run ID assigned to the crawl."""
    max_run_id = max((row["run_id"] for row in _get_run_logs(data, feed)), default=0)
    loads_by_crawl = group_rows(
        expected_crawl.get_feed_loads(data, feed), batch_key, "fetched_at", "crawl_id"
    )
    return {
        run_id: loads_by_crawl[key]
        for run_id, key in enumerate(sorted(loads_by_crawl), max_run_id + 1)
    }


def _get_current_records(loads):
    return [
        row["record"]
        for load in loads
        if load["is_current"]
        for row in load["products"]
    ]


def _is_digits(value):
    is_integral = type(value) in (int, float) and value % 1 == 0
    return bool(re.fullmatch("[0-9]+", str(int(value) if is_integral else value)))


def fetch_pages(data):
    columns = "feed", *REQUEST_KEY, "category_pos", "status", "body_bytes"
    return [pick(row, *columns) for row in expected_crawl.replay_page_fetch(data)]


def fetch_pages_live(data):
    category_groups = group_rows(captures.categories(data), "crawl_id", "kept")
    templates = group_rows(captures.templates(data), "store_id")
    for crawl in (
        row for row in rows_of(data, "category_lists") if row["feed"] in captures.FEEDS
    ):
        slugs = {row["slug"] for row in category_groups[crawl["crawl_id"], True]}
        if crawl["feed"] == "bundled":
            slugs |= {
                row["slug"] for row in templates[crawl["store_id"],] if row["slug"]
            }
        pages = [
            (slug, page)
            for slug in slugs
            for page in get_expected_attempts(data, crawl | {"slug": slug})
        ]
        for slug, response in [(None, crawl), *pages]:
            body_bytes = (
                None if response.get("body") is None else len(response["body"].encode())
            )
            request = pick(
                crawl,
                "feed",
                "crawl_id",
                "store_id",
                slug=slug,
                page=response.get("page"),
            )
            yield {
                **request,
                "status": response.get("status"),
                "body_bytes": body_bytes,
            }


def ingest_later_crawls(data):
    for feed in captures.FEEDS:
        runs = _group_loads_by_run(
            data,
            feed,
            lambda load: not date(2026, 4, 1)
            <= load["fetched_at"].date()
            <= date(2026, 4, 6),
        )
        current_loads = [
            load | {"run_id": run_id}
            for run_id, loads in runs.items()
            for load in loads
            if load["is_current"]
        ]
        for (table,), loads in group_rows(
            current_loads, lambda load: load["table_name"].lower()
        ).items():
            records = [
                (load["store_id"], row["record"])
                for load in loads
                for row in load["products"]
            ]
            cells = [
                (store_id, *leaf)
                for store_id, record in records
                for leaf in iter_leaf_fields(record)
            ]
            cells_by_store_and_path = group_rows(cells, itemgetter(0), itemgetter(1))
            for (path,), column_cells in group_rows(cells, itemgetter(1)).items():
                column_type = expected_extract.infer_column_type(
                    [value for _, _, value in column_cells]
                )
                for load in loads:
                    store_values = [
                        value
                        for _, _, value in cells_by_store_and_path[
                            load["store_id"], path
                        ]
                    ]
                    yield pick(
                        load,
                        "store_id",
                        "crawl_id",
                        "run_id",
                        "row_count",
                        feed=feed,
                        table_name=table,
                    ) | {
                        "path": path,
                        "column_type": column_type,
                        "filled": len(store_values),
                        "digit_values": sum(
                            column_type == "string" and _is_digits(value)
                            for value in store_values
                        ),
                    }


def recover_failed_loads(data):
    for feed in captures.FEEDS:
        runs, retries = _group_loads_by_run(data, feed), 0
        for run_id, loads in runs.items():
            run = pick(
                loads[0], "crawl_id", "run_status", feed=feed, run_id=run_id, attempt=1
            )
            run |= {"failed_stage": {"Error": "extract"}.get(run["run_status"])}
            run |= {"current_rows": len(_get_current_records(loads))}
            if any(
                load["table_name"].lower() == "raw_pantryproducts" for load in loads
            ):
                yield run | {
                    "run_status": "Error",
                    "failed_stage": "load",
                    "current_rows": 0,
                }
                retries += 1
                run |= {"run_id": max(runs) + retries, "attempt": 2}
            yield run


def ingest_to_database(data):
    for feed, price_path in zip(captures.FEEDS, (["InstorePrice"], ["pricing", "now"])):
        for (run_id,), rows in group_rows(_get_run_logs(data, feed), "run_id").items():
            terminal_statuses = sorted(
                {row["run_status"] for row in rows} & {"Completed", "Error"}
            )
            yield {
                "feed": feed,
                "run_id": run_id,
                "crawl_id": None,
                "log_rows": len(rows),
            } | {
                "outcome": terminal_statuses[-1] if terminal_statuses else "Unfinished",
                "old_log_chars": sum(len(row["run_log"] or "") for row in rows),
                **dict.fromkeys(["raw_tables", "stored_rows", "priced_rows"], 0),
            }
        for run_id, loads in _group_loads_by_run(data, feed).items():
            prices = [
                get_nested(record, *price_path)
                for record in _get_current_records(loads)
            ]
            yield pick(
                loads[0],
                "crawl_id",
                feed=feed,
                run_id=run_id,
                log_rows=2,
                old_log_chars=None,
            ) | {
                "outcome": loads[0]["run_status"],
                "raw_tables": sum(load["is_current"] for load in loads),
                "stored_rows": len(prices),
                "priced_rows": sum(
                    not isinstance(value, dict | None) for value in prices
                ),
            }


def log_crawl_progress(data):
    crawls_by_id = {
        crawl["crawl_id"]: crawl for crawl in rows_of(data, "category_lists")
    }
    category_groups = group_rows(
        expected_crawl.plan_categories(data), "crawl_id", "kept"
    )

    def get_http_errors(response):
        return (
            [f"<Response [{response['status']}]>"]
            if response.get("status", 200) != 200
            else []
        )

    def iter_log_messages(crawl_id, loads):
        yield from get_http_errors(crawls_by_id[crawl_id])
        for category in category_groups[crawl_id, True]:
            name = category["table_name"].removeprefix("raw_").removesuffix("Products")
            label, (count_page, *pages) = (
                f"category [{category['ordinal']}:{name}]",
                get_expected_attempts(data, category),
            )
            yield from [
                f"Extracting products for {label}",
                *get_http_errors(count_page),
            ]
            for page in (page for page in pages if page["verdict"] != "missing"):
                yield from [
                    f"Extracting page [{page['page']} / {len(pages)}] of {label}",
                    *get_http_errors(page),
                ]
            if not any(page["products"] for page in pages):
                yield f"{name} df is empty"
        for load in (load for load in loads if load["is_current"]):
            yield f"Successful write to table: {load['table_name']}, rows inserted/updated: {load['row_count']}"

    for feed in captures.FEEDS:
        for run_id, loads in _group_loads_by_run(data, feed).items():
            run = pick(loads[0], "crawl_id", feed=feed, run_id=run_id)
            messages = (
                iter_log_messages(run["crawl_id"], loads)
                if loads[0]["run_status"] == "Completed"
                else []
            )
            for position, message in enumerate(messages):
                level = "ERROR" if message.startswith("<Response") else "INFO"
                yield {**run, "entry_pos": position, "level": level, "message": message}


def archive_crawls(data):
    feed_specs = {
        "bundled": (
            expected_extract.bundled_product,
            "stockcode",
            "barcode",
            "instore_price",
        ),
        "results": (expected_extract.results_product, "product_id", "gtin", "price"),
    }
    for feed, (
        parse_product,
        product_col,
        barcode_col,
        price_col,
    ) in feed_specs.items():
        existing_rows = {
            row["record_id"]: row for row in rows_of(data, f"{feed}_products")
        }.values()
        archive = [
            row | {"price": get_nested(row, "pricing", "now")} for row in existing_rows
        ] + [
            parse_product(row)
            | pick(load, "store_id", run_id=run_id, run_at=load["fetched_at"])
            for run_id, loads in _group_loads_by_run(data, feed).items()
            for load in loads
            for row in load["products"]
        ]
        for rows in group_rows(
            archive, "run_id", "store_id", "run_at", "slug"
        ).values():
            prices = [
                row[price_col] for row in rows if 0 < (row[price_col] or 0) < math.inf
            ]
            yield pick(
                rows[0],
                "run_id",
                "store_id",
                "run_at",
                "slug",
                feed=feed,
                records=len(rows),
            ) | {
                "products": len({row[product_col] for row in rows} - {None}),
                "codes": len({row[barcode_col] for row in rows} - {None}),
                "mean_price": fmean(prices) if prices else None,
            }
