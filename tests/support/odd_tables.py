"""Generate small input tables with a high density of edge cases.

All data is synthetic, including the API keys and the deliberately corrupted strings.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from itertools import count
from random import Random

# This hour falls in New York's DST gap, which exposes arithmetic that depends on the session time zone.
START_TIME = datetime(2026, 3, 8, 2, 0)

SLUGS = ["pet", "meals-2go", "UHT-milk", "café-corner", "lunch-box", "household"]
EDGE_CASE_SLUGS = [
    "specials",
    "Specials",
    "back-to-school",
    "PET",
    "pet-",
    "lunchbox",
    "",
    "007",
    "a b=c%",
    None,
]
BRANDS = [
    "Red Rock",
    "  RED\u00a0 rock\t",
    "red-rock",
    "Épi & Co",
    "épi co",
    "Zed",
    "NaN",
    " ",
    "",
    None,
]
SIZES = [
    "500G",
    "0.5kg",
    "1.1 KG",
    "1100g",
    "3x0.1L",
    "300mL",
    "each",
    "2 pack",
    "0g",
    "per kg",
    "5g\n",
    None,
]
PRICES = [
    1.0,
    1.0,
    2.5,
    2.5,
    2.5,
    4.0,
    10.0,
    10.01,
    0.62,
    99.0,
    0.0,
    -0.0,
    -1.0,
    math.inf,
    math.nan,
    None,
]
UNIT_PRICE_LABELS = [
    "$1.25 / 100G",
    "$0.12345/1kg",
    " $1,200.5 / 3 ea ",
    "$2 / 0L",
    "$0 / 1ML",
    "$1.01/32ml",
    "x",
    None,
]
WORDS = [
    "Red",
    "rock",
    "Açaí",
    "acai",
    "tea",
    "TEA",
    "50%",
    "mild",
    "抹茶",
    "soup\n",
    "🌶",
    "crisp",
]
MALFORMED_JSON = [
    "<html>wait</html>",
    "",
    " ",
    "{}",
    "[]",
    "null",
    "7",
    '{"a": NaN}',
    None,
]

SCHEMA_DRIFT_FIELDS = {
    "SupplyLimit": [36, "036", 1.5, None],
    "DisplayPosition": [3, 5.0],
    "Offer": [{"Value": 2}, "none", {}],
    "Offer_Value": [2, True],
    "Page": ["its own page"],
    "name": ["differs only in case"],
    "Tags": [[], [{"Kind": "x", "Text": None}], [1, "two", [3]]],
    "Delivery": [{"MinimumOrderValue": 50}, None],
    "Odd \"key'? [0]": [{"a.b": 1}, {"": 2**63}],
    "Deep": [
        {
            "a": {
                "b": {
                    "c": {"d": {"e": {"f": {"g": "{end}", "h": {}, "i": None}}, "j": 1}}
                }
            }
        }
    ],
    "AdditionalAttributes": [
        {"MaximumSize": 9, "ChildrensClothingSize": "00", "Nutrition": {"Stars": 4}},
        {"ChildrensClothingSize": 2, "Nutrition": {"Stars": 2.5}, "Längste" * 8: "é"},
    ],
}


def gtin(number: int) -> str:
    """Return a 13-digit barcode with a valid check digit."""
    digits = f"{200_000_000_000 + number}"
    return digits + str(
        -sum(
            int(digit) * (3 if position % 2 else 1)
            for position, digit in enumerate(digits)
        )
        % 10
    )


class EdgeCaseTableGenerator:
    """Generate all input tables from a single random seed."""

    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.ids = count(1)

    def build(self) -> dict[str, list[dict]]:
        category_lists = []
        pages = {"bundled": [], "results": []}
        for crawl_id in range(1, 61):
            feed = "bundled" if crawl_id % 2 else "results"
            slugs = self.random.sample(SLUGS, self.pick([0, 2, 3])) + [
                self.pick(EDGE_CASE_SLUGS)
            ]
            crawl = {"crawl_id": crawl_id, "store_id": crawl_id % 8}
            if crawl_id % 20:
                category_lists.append({**crawl, **self.category_list(feed, slugs)})
            for slug in filter(lambda slug: slug is not None, slugs):
                pages[feed] += self.category_pages(feed, {**crawl, "slug": slug})
        return {
            "category_lists": category_lists,
            "bundled_pages": self.with_copies(pages["bundled"]),
            "results_pages": self.with_copies(pages["results"]),
            "request_templates": [
                self.template_file(store_id) for store_id in range(8)
            ],
            "run_logs": self.run_logs(),
            "bundled_products": self.with_copies(
                [self.bundled_listing() for _ in range(900)]
            ),
            "results_products": self.with_copies(
                [self.results_listing() for _ in range(700)]
            ),
            "match_labels": [self.match_label() for _ in range(150)],
        }

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.sample(rows, len(rows) // 10) + [self.pick(rows)] * 30
        return self.random.sample(rows, len(rows))

    def moment(self, window_minutes: int) -> datetime:
        offset = timedelta(minutes=5 * self.random.randrange(window_minutes // 5))
        return START_TIME + offset + timedelta(microseconds=self.pick([0, 0, 0, 1]))

    def text_of(self, value: object, error_rate: float) -> str | None:
        text = json.dumps(
            value, indent=self.pick([None, 1]), ensure_ascii=self.sometimes(0.5)
        )
        if self.sometimes(error_rate):
            return self.pick(
                [
                    *MALFORMED_JSON,
                    text[:-1],
                    text + "]",
                    text + text,
                    text + ",1",
                    text.lower(),
                ]
            )
        return text

    def answer(self, body: object, error_rate: float) -> dict:
        status = self.pick([429, 500, 204, None]) if self.sometimes(error_rate) else 200
        return {"status": status, "body": self.text_of(body, error_rate)}

    def category_list(self, feed: str, slugs: list[str | None]) -> dict:
        def build_node(slug: str | None, depth: int) -> dict:
            children = [
                build_node(self.pick(EDGE_CASE_SLUGS), depth - 1)
                for _ in range(min(depth, self.pick([1, 1, 2])))
            ]
            children = children or self.pick([[], None])
            label = self.pick(['Pet "&" \\ é', "Pet", "Pet", None])
            if feed == "results":
                return {"seoToken": slug, "name": label, "catalogGroupView": children}
            node_id = self.pick(["n1", None])
            return {
                "NodeId": node_id,
                "UrlFriendlyName": slug,
                "Description": label,
                "Children": children,
            }

        listed_slugs = (
            slugs + slugs[:1] * self.sometimes(0.05) if self.sometimes(0.93) else []
        )
        nodes = [build_node(slug, self.pick([0, 1, 8])) for slug in listed_slugs]
        body = {
            "catalogGroupView": nodes,
            "ListTopLevelPiesCategories": {"Categories": nodes},
        }
        feed = "other" if self.sometimes(0.03) else feed
        return {"feed": feed, "fetched_at": self.moment(30), **self.answer(body, 0.06)}

    def category_pages(self, feed: str, category: dict) -> list[dict]:
        total = self.pick([-3, 0, 2, 24, 25, 48, 49, 97])
        error_rate = self.pick([0, 0, 0, 0.1, 0.7])
        day_offset = timedelta(days=self.pick([0, 0, 1, 4]))
        rows = []
        for page in range(4):
            for _ in range(self.pick([0, 1, 1, 1, 1, 1, 1, 2, 2])):
                reported_total = (
                    self.pick([total + 1, str(total), 2.5, None])
                    if self.sometimes(0.08)
                    else total
                )
                fetched_at = self.moment(90) + day_offset
                received_at = fetched_at + timedelta(
                    minutes=self.pick([0, 10, 11, 7000])
                )
                attempt = {
                    "response_id": next(self.ids),
                    "fetched_at": fetched_at,
                    "received_at": received_at,
                }
                response = self.answer(
                    self.page_body(feed, reported_total, error_rate), error_rate
                )
                rows.append({**category, "page": page, **attempt, **response})
        return rows

    def page_body(self, feed: str, total: object, error_rate: float) -> dict:
        def build_records(key: str) -> dict:
            if self.sometimes(error_rate / 3):
                return self.pick(
                    [{}, {key: "text"}, {key: [None]}, {key: [{}, 1]}, {key: {}}]
                )
            build_record = (
                self.bundled_record if feed == "bundled" else self.results_record
            )
            return {
                key: (
                    [build_record() for _ in range(self.pick([0, 1, 2, 2]))]
                    if self.sometimes(0.9)
                    else None
                )
            }

        if feed == "results":
            return {
                "pageProps": {
                    "searchResults": {"noOfResults": total, **build_records("results")}
                }
            }
        extra_fields = [{"Layout": "single"}, {"Layout": None}, {"bundle": {"x": None}}]
        bundles = [
            {**self.pick(extra_fields), **build_records("Products")}
            for _ in range(self.pick([0, 1, 2, 3]))
        ]
        return {
            "TotalRecordCount": total,
            "Bundles": bundles + [None] * self.sometimes(error_rate / 5),
        }

    def some_of(self, choices: dict[str, list], probability: float) -> dict:
        return {
            key: self.pick(values)
            for key, values in choices.items()
            if self.sometimes(probability)
        }

    def bundled_record(self) -> dict:
        standard_fields = {
            "Stockcode": [1, 2, 3, 4, 5, None, "6"],
            "Barcode": ["093 1", 931, ["07 1", "72"], [], None],
            "Name": ['Tea "x"\n🌶', "NaN", "", None],
            "Brand": BRANDS,
            "InstorePrice": [1.5, 10, -2.25, None, "NaN", {"now": 1}],
            "InstoreWasPrice": [2.5, 3, True, [1]],
            "InstoreHasCupPrice": [True, True, False, "true", 1],
            "InstoreCupString": UNIT_PRICE_LABELS,
            "Unit": ["Each", " KG", None],
            "PackageSize": SIZES,
            "DetailsImagePaths": [["a.jpg", "b.jpg"], [], [None], None, "a.jpg"],
        }
        return self.some_of(
            standard_fields, self.pick([0, 0.9, 0.9, 0.9])
        ) | self.some_of(SCHEMA_DRIFT_FIELDS, 0.08)

    def results_record(self) -> dict:
        standard_fields = {
            "_type": ["PRODUCT"] * 6 + ["product", "SINGLE_TILE", None],
            "id": [1, 2, 3, None, "4"],
            "gtin": ["0093", None],
            "name": ["Tea\t", None],
            "brand": BRANDS,
            "size": SIZES,
            "pricing": [
                {"now": 2.5, "was": 3, "unit": {"price": 1}},
                {"now": 4},
                {"now": 0},
                {"now": "1"},
                "x",
            ],
        }
        return self.some_of(standard_fields, 0.9) | self.some_of(
            {"adId": ["ad-1", 7]}, 0.03
        )

    def template_file(self, store_id: int) -> dict:
        choices = {
            "categoryId": ["n1", None],
            "pageNumber": [7, None],
            "filters": [[], [{"pageNumber": 9}]],
            "isSpecial": [None],
            "ratio": [0.25],
        }
        urls = [f"/shop/browse/{slug}" for slug in SLUGS + EDGE_CASE_SLUGS] + [
            "pet",
            None,
            5,
        ]
        templates = [{"url": url, **self.some_of(choices, 0.7)} for url in urls] + [
            {},
            "text",
            None,
        ]
        text = json.dumps(self.random.sample(templates, 19))
        return {
            "store_id": store_id,
            "content": {0: "[]", 2: "{}", 7: text[:-9]}.get(store_id, text),
        }

    def run_logs(self) -> list[dict]:
        rows_by_key = {}
        for _ in range(220):
            run_id = self.random.randrange(40)
            status = self.pick(["Started"] * 4 + ["Completed"] * 3 + ["Error"])
            row = {
                "feed": self.pick(["bundled"] * 6 + ["results"] * 3 + ["Other"]),
                "run_id": run_id,
                "run_timestamp": self.moment(20 if status == "Started" else 45)
                + timedelta(minutes=run_id * 5),
                "run_status": status.lower() if self.sometimes(0.03) else status,
            }
            rows_by_key[tuple(row.values())] = {
                **row,
                "run_config": self.run_config(),
                "run_log": self.log_text(),
            }
        return list(rows_by_key.values())

    def run_config(self) -> str | None:
        extract_options = {
            "store_id": ["10", "10", "9", None],
            "subscription_key": ["made.up", "made-up$1", "", None],
        }
        other_sections = {
            "load": [{"method": "overwrite"}, {"size": 2.5}],
            "more": [{"a": {"b": [1, "x"]}}, True, {}],
        }
        return self.text_of(
            {
                "extract": self.some_of(extract_options, 0.9),
                **self.some_of(other_sections, 0.5),
            },
            0.1,
        )

    def log_text(self) -> str | None:
        timestamps = [
            "2026-03-08 01:59:59,999",
            "2026-03-08 02:30:00,001",
            "2026-03-08 03:00:00,000",
        ] * 3
        timestamps += [
            "2026-02-30 01:00:00,000",
            "2026-03-08 25:00:00,000",
            "2026-03-08 01:00:61,000",
        ]
        messages = [
            "Extracting page [1 / 2] of category [1:Pet]",
            "Extracting page [2 / 2] of category [10:Café:x]]",
            "Extracting page [1 / 2] of category [1:Pet]\r",
            "<Response [503]>",
            "Successful write to table: raw_PetProducts, rows inserted/updated: 3",
            "Successful write to table: raw_Meals2GoProducts, rows inserted/updated: 04",
            "",
        ]
        unstructured_lines = [
            "",
            "  File x",
            "a.KeyError: 'x': y",
            "no type: here",
            "key made.up madexup made-up$1",
            "[info][x]: ",
        ]
        lines = [
            (
                self.pick(unstructured_lines)
                if self.sometimes(0.3)
                else f"[INFO][{self.pick(timestamps)}]: {self.pick(messages)}"
            )
            for _ in range(self.random.randrange(8))
        ]
        return (
            "\n".join(lines) + self.pick(["", "\n", "\n\n"])
            if self.sometimes(0.95)
            else None
        )

    def listing(self) -> tuple[dict, int | None, str | None]:
        product_key = self.pick([1, 1, 2, 3, 5, None, self.random.randrange(-5, 120)])
        run_at = START_TIME + timedelta(
            days=self.pick([0, 1, 3, 7, 14, 15, 28, 29, 42, 70]),
            hours=self.pick([0, 0, 1]),
        )
        name = " ".join(self.random.sample(WORDS, self.pick([0, 1, 2, 3, 4, 6])))
        common_fields = {
            "record_id": next(self.ids),
            "run_id": self.random.randrange(45),
            "store_id": self.pick([1, 1, 1, 2, 3, 4]),
            "run_at": run_at,
            "loaded_at": run_at + timedelta(days=self.pick([0, 0, 16])),
            "slug": self.pick([*SLUGS, *SLUGS, "PET"]),
            "page": self.pick([1, 2]),
            "name": name if self.sometimes(0.95) else None,
            "brand": self.pick(BRANDS[:3] * 3 + BRANDS),
            "package_size": self.pick(SIZES + ["500 g"] * 8),
        }
        barcode = gtin((product_key or 0) + self.pick([0, 0, 1]))
        invalid_barcodes = [
            barcode[:-1] + str(9 - int(barcode[-1])),
            "0" * 13,
            f"0{barcode}1",
            "١٢٣٤٥٦٧٨",
            " ",
            None,
        ]
        return (
            common_fields,
            product_key,
            self.pick(
                [barcode, f"0{barcode}", f" {barcode[:4]} {barcode[4:]}"] * 4
                + invalid_barcodes
            ),
        )

    def bundled_listing(self) -> dict:
        common_fields, product_key, barcode = self.listing()
        return {
            **common_fields,
            "stockcode": product_key,
            "barcode": barcode,
            "instore_price": self.pick(PRICES),
            "instore_was_price": self.pick(PRICES),
            "instore_has_cup_price": self.pick([True, True, True, False, None]),
            "instore_cup_string": self.pick(UNIT_PRICE_LABELS),
            "unit": self.pick(["Each", "  ", None]),
            "details_image_paths": self.pick([["a.jpg", "b.jpg"], [None], [], None]),
            "additional_attributes": self.pick(
                [{"maximum_size": 3, "display_value": "NaN"}, None]
            ),
        }

    def results_listing(self) -> dict:
        common_fields, product_key, barcode = self.listing()
        unit = self.pick(
            [{"quantity": 1, "measure": "NaN", "price": self.pick(PRICES)}, None]
        )
        pricing = {"now": self.pick(PRICES), "was": self.pick(PRICES), "unit": unit}
        return {
            **common_fields,
            "product_id": product_key,
            "gtin": barcode,
            "pricing": pricing if self.sometimes(0.95) else None,
        }

    def match_label(self) -> dict:
        stockcode = self.random.randrange(30)
        product_id = self.random.randrange(8)
        label = self.pick([True, False, False, None])
        return {
            "label_id": next(self.ids),
            "stockcode": stockcode,
            "product_id": product_id,
            "is_match": label,
        }
