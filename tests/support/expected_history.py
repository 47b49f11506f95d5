"""Reference implementations of the log and snapshot jobs that have no SQL equivalent."""

from __future__ import annotations

import math
import re
from datetime import datetime
from itertools import pairwise

from tests.support.captures import (
    to_compact_json,
    get_nested,
    group_rows,
    iter_leaf_fields,
    cast_or_none,
    parse_json,
    pick,
)
from tests.support.tables import rows_of

LOG_KEY = ("feed", "run_id", "run_timestamp", "run_status")


def _parse_log_timestamp(text):
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S,%f")
    except ValueError:
        return None


def run_log_entries(data):
    for row in rows_of(data, "run_logs"):
        entries = []
        for line in (row["run_log"] or "").split("\n"):
            if prefix := re.match(
                r"\[([A-Z]+)\]\[(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3})\]: ", line
            ):
                entries.append((prefix, [line[prefix.end() :]]))
            elif entries:
                entries[-1][1].append(line)
        for position, (prefix, lines) in enumerate(entries):
            entry = {
                "level": prefix[1],
                "logged_at": _parse_log_timestamp(prefix[2]),
                "message": "\n".join(lines).rstrip("\n"),
            }
            yield pick(row, *LOG_KEY, entry_pos=position, **entry)


def redact_run_logs(data):
    for row in rows_of(data, "run_logs"):
        config = cast_or_none(parse_json(row["run_config"]), dict)
        log_text = row["run_log"]
        if secret := cast_or_none(
            get_nested(config, "extract", "subscription_key"), str
        ):
            config["extract"]["subscription_key"] = "***"
            log_text = log_text and log_text.replace(secret, "***")
        config, log_text = (
            (None, None) if config is None else (to_compact_json(config), log_text)
        )
        yield pick(
            row, *LOG_KEY, had_secret=bool(secret), run_config=config, run_log=log_text
        )


def config_changes(data):
    def flatten_config(row):
        config = cast_or_none(parse_json(row["run_config"]), dict) or {}
        return {
            path: value if isinstance(value, str) else to_compact_json(value)
            for path, value in iter_leaf_fields(config)
        }

    started_runs = [
        row for row in rows_of(data, "run_logs") if row["run_status"] == "Started"
    ]
    started_runs.sort(key=lambda row: (row["run_timestamp"], row["run_id"]))
    for (_, store), rows in group_rows(
        started_runs, "feed", lambda row: flatten_config(row).get("extract.store_id")
    ).items():
        for before, after in pairwise([] if store is None else rows):
            configs = flatten_config(before), flatten_config(after)
            for path in {path for path, _ in configs[0].items() ^ configs[1].items()}:
                is_secret = path.endswith("subscription_key")
                old, new = (
                    "***" if is_secret and path in config else config.get(path)
                    for config in configs
                )
                yield pick(
                    after,
                    *LOG_KEY[:3],
                    path=path,
                    store=store,
                    old_value=old,
                    new_value=new,
                )


def snapshot_diff(data):
    def get_min_valid_prices(rows):
        rows_by_product = group_rows(
            [row for row in rows if row["product_id"] is not None], "product_id"
        )
        raw_prices = {
            key: [get_nested(row, "pricing", "now") or 0 for row in group]
            for (key,), group in rows_by_product.items()
        }
        return {
            key: min((p for p in values if 0 < p < math.inf), default=None)
            for key, values in raw_prices.items()
        }

    for rows in group_rows(
        rows_of(data, "results_products"), "store_id", "slug"
    ).values():
        for ((previous_run_at,), before), (_, after) in pairwise(
            sorted(group_rows(rows, "run_at").items())
        ):
            old, new = get_min_valid_prices(before), get_min_valid_prices(after)
            for key in {key for key, _ in old.items() ^ new.items()}:
                yield pick(
                    after[0],
                    "store_id",
                    "slug",
                    "run_at",
                    product_id=key,
                    previous_run_at=previous_run_at,
                ) | {
                    "change": (
                        "added"
                        if key not in old
                        else "repriced" if key in new else "removed"
                    ),
                    "old_price": old.get(key),
                    "new_price": new.get(key),
                }


def overwrite_flat_table(data):
    columns = (
        "pricing_now",
        "pricing_was",
        "pricing_unit_quantity",
        "pricing_unit_measure",
        "pricing_unit_price",
    )
    for row in rows_of(data, "results_products"):
        values = {name: get_nested(row, *name.split("_")) for name in columns}
        nan_replacements = {
            name: None
            for name, value in values.items()
            if isinstance(value, float) and math.isnan(value)
        }
        yield pick(row, "record_id", "name") | values | nan_replacements
