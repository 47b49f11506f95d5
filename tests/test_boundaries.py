"""Boundary tests that compare reports on synthetic rows with hand-computed results."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta

import pytest

from aislemill import jobs
from tests.support.compare import collect_sorted_rows
from tests.support.tables import write_tables

ONE_MICROSECOND = timedelta(microseconds=1)
BARCODE = "4006381333931"


def day(offset):
    return datetime(2026, 3, 1) + timedelta(days=offset)


def timestamp_at_second(offset):
    return day(0) + timedelta(seconds=offset)


def listings(columns, *rows, **common_fields):
    """Build listing records with sequential record IDs, defaulting to a single store."""
    defaults = {
        "store_id": 1,
        "run_id": 1,
        "slug": "pet",
        "page": 1,
        "loaded_at": day(99),
        **common_fields,
    }
    return [
        {"record_id": record_id, **defaults, **dict(zip(columns.split(), row))}
        for record_id, row in enumerate(rows)
    ]


def write_single_product_tables(data_dir, extra_columns, *rows):
    return write_tables(
        data_dir,
        bundled_products=listings(
            f"run_at instore_price {extra_columns}", *rows, stockcode=7
        ),
    )


def run_log(data_dir, *rows):
    common_fields = {
        "feed": "bundled",
        "run_config": json.dumps({"extract": {"store_id": "1"}}),
    }
    entries = [
        {
            "run_id": run_id,
            "run_status": status,
            "run_timestamp": timestamp_at_second(offset),
            **common_fields,
        }
        for run_id, status, offset in rows
    ]
    return write_tables(data_dir, run_logs=entries)


def test_price_history_opens_new_period_for_recurring_price_and_ignores_invalid_prices(
    spark, tmp_path
):
    prices = [
        (0, 2.0),
        (0, 3.0),
        (1, math.nan),
        (2, 0.0),
        (3, 2.0),
        (4, 1.5),
        (5, math.inf),
        (6, 2.0),
    ]
    history_df = jobs.price_history(
        spark,
        write_single_product_tables(
            tmp_path, "", *((day(offset), price) for offset, price in prices)
        ),
    )
    assert collect_sorted_rows(
        history_df, "valid_from", "valid_to", "last_seen", "price", "observations"
    ) == [
        (day(0), day(4), day(3), 2.0, 2),
        (day(4), day(6), day(4), 1.5, 1),
        (day(6), None, day(6), 2.0, 1),
    ]


def test_promotion_ends_on_equal_was_price_and_gaps_use_calendar_days(spark, tmp_path):
    end_of_day = day(2) - ONE_MICROSECOND
    rows = [
        (day(0), 3.0, 4.0),
        (end_of_day, 2.0, 4.0),
        (day(2), 1.0, 4.0),
        (day(2), 4.0, 4.0),
        (day(3), 3.5, 4.0),
    ]
    promotions_df = jobs.promotion_spells(
        spark, write_single_product_tables(tmp_path, "instore_was_price", *rows)
    )
    assert collect_sorted_rows(
        promotions_df,
        "started_at",
        "last_seen",
        "lowest_price",
        "ongoing",
        "days_since_previous",
    ) == [
        (day(0), end_of_day, 2.0, False, None),
        (day(3), day(3), 3.5, True, 2),
    ]


def test_was_price_lookback_is_exactly_four_weeks(spark, tmp_path):
    rows = [
        (day(0), 5.0, 6.0),
        (day(28), 3.0, 5.0),
        (day(28) + ONE_MICROSECOND, 3.0, 5.0),
        (day(29), 3.0, math.inf),
    ]
    checked_df = jobs.was_price_check(
        spark, write_single_product_tables(tmp_path, "instore_was_price", *rows)
    )
    assert collect_sorted_rows(
        checked_df, "run_at", "prior_count", "prior_high", "verdict"
    ) == [
        (day(0), 0, None, "unknown"),
        (day(28), 1, 5.0, "supported"),
        (day(28) + ONE_MICROSECOND, 1, 3.0, "unsupported"),
    ]


def test_pack_shrinkage_requires_same_unit_and_no_price_drop(spark, tmp_path):
    packs = [
        (4.0, "1kg"),
        (4.0, "2 x 500G"),
        (4.0, "per kg"),
        (4.0, "800g"),
        (3.9, "700g"),
        (5.0, "600ml"),
    ]
    data_dir = write_single_product_tables(
        tmp_path,
        "package_size",
        *((day(offset), *pack) for offset, pack in enumerate(packs)),
    )
    shrinkage_rows = collect_sorted_rows(
        jobs.pack_shrinkage(spark, data_dir),
        "run_at",
        "old_amount",
        "new_amount",
        "unit_price_ratio",
    )
    assert shrinkage_rows == [(day(3), 1000.0, 800.0, 1.25)]


def test_rival_price_asof_join_has_inclusive_two_week_window(spark, tmp_path):
    run_times = [
        (day(0) - ONE_MICROSECOND,),
        (day(0),),
        (day(14),),
        (day(14) + ONE_MICROSECOND,),
    ]
    rival_prices = [
        (day(0), {"now": 3.0}),
        (day(0), {"now": 2.5}),
        (day(1), {"now": -1.0}),
    ]
    data_dir = write_tables(
        tmp_path,
        bundled_products=listings(
            "run_at", *run_times, barcode=BARCODE, instore_price=2.0
        ),
        results_products=listings("run_at pricing", *rival_prices, gtin=f"0 {BARCODE}"),
    )
    assert collect_sorted_rows(
        jobs.rival_price_asof(spark, data_dir), "record_id", "rival_at", "rival_price"
    ) == [
        (0, None, None),
        (1, day(0), 2.5),
        (2, day(0), 2.5),
        (3, None, None),
    ]


def test_overlapping_runs_excludes_adjacent_and_unfinished_runs(spark, tmp_path):
    start_events = [
        (1, "Started", 0),
        (2, "Started", 10),
        (3, "Started", 19.5),
        (4, "Started", 5),
    ]
    data_dir = run_log(
        tmp_path,
        *start_events,
        (1, "Completed", 10),
        (2, "Error", 20),
        (3, "Completed", 30),
    )
    assert collect_sorted_rows(jobs.overlapping_runs(spark, data_dir)) == [
        ("bundled", 2, 3, "1", timestamp_at_second(19.5), 0.5)
    ]


def test_error_takes_precedence_over_completed_and_statuses_are_case_sensitive(
    spark, tmp_path
):
    same_id_events = [
        (1, "Started", 0),
        (1, "Started", 1),
        (1, "Error", 2),
        (1, "Completed", 3.25),
    ]
    data_dir = run_log(
        tmp_path,
        *same_id_events,
        (2, "Started", 0),
        (2, "completed", 1),
        (3, "Completed", 1),
    )
    assert collect_sorted_rows(
        jobs.run_outcomes(spark, data_dir), "run_id", "starts", "outcome", "seconds"
    ) == [
        (1, 2, "Error", 3.25),
        (2, 1, "Unfinished", None),
        (3, 0, "Completed", None),
    ]


def test_failure_burst_requires_three_distinct_consecutive_failures(spark, tmp_path):
    common_fields = {
        "crawl_id": 1,
        "store_id": 1,
        "slug": "pet",
        "page": 1,
        "fetched_at": day(0),
        "received_at": day(0),
    }
    statuses = [500, 500, 200, 429, None, 429, 200, 404, 404, 404]
    pages = [
        {"response_id": response_id, "status": status, **common_fields}
        for response_id, status in enumerate(statuses)
    ]
    bursts_df = jobs.failure_bursts(
        spark, write_tables(tmp_path, bundled_pages=[*pages, pages[0]])
    )
    assert collect_sorted_rows(
        bursts_df, "first_response_id", "failures", "throttled", "recovered"
    ) == [
        (3, 3, 2, True),
        (7, 3, 0, False),
    ]


def test_snapshot_staleness_counts_later_runs_of_same_store(spark, tmp_path):
    rows = [
        (1, "pet", day(0)),
        (1, "pet", day(0)),
        (1, "Pet", day(1)),
        (1, "tea", day(1) + ONE_MICROSECOND),
        (2, "pet", day(0)),
    ]
    records = listings("store_id slug run_at", *rows)
    stale_df = jobs.stale_tables(
        spark, write_tables(tmp_path, bundled_products=[*records, records[0]])
    )
    assert collect_sorted_rows(
        stale_df, "store_id", "slug", "missed_runs", "stale_rows"
    ) == [(1, "Pet", 1, 1), (1, "pet", 2, 2)]


def test_prices_within_factor_of_four_of_lower_median_are_not_outliers(spark, tmp_path):
    prices = [0.99, 1.0, 4.0, 5.0, 16.0, 16.01, 0.0, math.inf, math.nan]
    outliers_df = jobs.price_outliers(
        spark,
        write_single_product_tables(
            tmp_path, "", *((day(0), price) for price in prices)
        ),
    )
    assert collect_sorted_rows(outliers_df, "record_id", "median_price", "reason") == [
        (0, 4.0, "low"),
        (5, 4.0, "high"),
        (6, 4.0, "impossible"),
        (7, 4.0, "impossible"),
    ]


def test_barcode_audit_applies_first_matching_rule(spark, tmp_path):
    expected_by_barcode = {
        None: ("missing", None),
        "  ": ("missing", None),
        "0000000": ("malformed", None),
        f"{BARCODE}\n": ("malformed", None),
        "00000000": ("placeholder", None),
        "4006381333932": ("bad_check", None),
        "9638 5074": ("valid", "00000096385074"),
    }
    data_dir = write_tables(
        tmp_path,
        bundled_products=listings("stockcode barcode", *enumerate(expected_by_barcode)),
    )
    audit_rows = collect_sorted_rows(
        jobs.barcode_audit(spark, data_dir), "product_key", "verdict", "gtin14"
    )
    assert [row[1:] for row in audit_rows] == list(expected_by_barcode.values())


def test_brand_share_normalizes_names_and_counts_unbranded_products_in_total(
    spark, tmp_path
):
    brands = ["ZED\u00a0co", " zed\tCO ", "e", "d", "c", "b", "a", None]
    data_dir = write_tables(
        tmp_path, bundled_products=listings("stockcode brand", *enumerate(brands))
    )
    assert collect_sorted_rows(
        jobs.brand_share(spark, data_dir), "place", "brand", "share"
    ) == [
        (1, "Zed Co", 0.25),
        *((rank, brand, 0.125) for rank, brand in enumerate("ABCD", 2)),
    ]


def test_category_overlap_reports_both_directions_and_ignores_null_product_keys(
    spark, tmp_path
):
    rows = [
        ("pet", 1),
        ("pet", 1),
        ("pet", 2),
        ("pet", None),
        ("Pet", 1),
        ("tea", None),
    ]
    overlap_df = jobs.category_overlap(
        spark,
        write_tables(tmp_path, bundled_products=listings("slug stockcode", *rows)),
    )
    assert collect_sorted_rows(overlap_df) == [
        ("Pet", "pet", 1, 1.0, 0.5),
        ("pet", "Pet", 1, 0.5, 0.5),
    ]


def test_offer_week_starts_on_wednesday_and_counts_each_store_once(spark, tmp_path):
    wednesday = day(3)
    rows = [
        (1, wednesday - ONE_MICROSECOND, 1),
        (1, wednesday, 9),
        (1, day(9), 5),
        (2, day(4), 2),
        (3, day(4), 2),
        (4, day(4), 3),
    ]
    priced_rows = [
        (store_id, run_at, {"now": float(price)}) for store_id, run_at, price in rows
    ]
    data_dir = write_tables(
        tmp_path,
        results_products=listings(
            "store_id run_at pricing", *priced_rows, product_id=7
        ),
    )
    assert collect_sorted_rows(jobs.store_price_spread(spark, data_dir)) == [
        (7, wednesday.date(), 4, 2.0, 2.5, 5.0, 2)
    ]


def test_discount_requires_finite_higher_was_price(spark, tmp_path):
    rows = [
        (day(1), 0.0, 4.0),
        *((day(1), 3.0, was_price) for was_price in (4.0, 3.0, math.inf, math.nan)),
    ]
    rollup_df = jobs.discount_rollup(
        spark, write_single_product_tables(tmp_path, "instore_was_price", *rows)
    )
    assert (
        collect_sorted_rows(rollup_df, "records", "offers", "offer_share", "mean_depth")
        == [(4, 1, 0.25, 0.25)] * 4
    )


def test_weekly_price_panel_forward_fills_gaps_up_to_last_observation(spark, tmp_path):
    rows = [
        (day(1), 1.0),
        (day(8) - ONE_MICROSECOND, 2.0),
        (day(9), math.nan),
        (day(15), 3.0),
        (day(22), 0.0),
    ]
    assert collect_sorted_rows(
        jobs.weekly_price_panel(
            spark, write_single_product_tables(tmp_path, "", *rows)
        ),
        "week",
        "price",
        "carried",
    ) == [
        (day(1).date(), 2.0, False),
        (day(8).date(), 2.0, True),
        (day(15).date(), 3.0, False),
    ]


def test_price_index_chains_only_consecutive_weeks(spark, tmp_path):
    rows = [(day(1), 2.0), (day(8), 3.0), (day(9), 5.0), (day(22), 8.0), (day(29), 4.0)]
    weekly_rows = collect_sorted_rows(
        jobs.price_index(spark, write_single_product_tables(tmp_path, "", *rows)),
        "week",
        "matched",
        "price_index",
    )
    assert [matched for _, matched, _ in weekly_rows] == [0, 1, 0, 1]
    assert [index for _, _, index in weekly_rows] == pytest.approx([100, 150, 150, 75])


def test_run_durations_use_only_completed_runs_with_start_event(spark, tmp_path):
    start_events = [(run_id, "Started", 0) for run_id in (1, 2, 3, 4)]
    end_events = [
        (1, "Completed", 1.5),
        (2, "Completed", 2),
        (2, "Completed", 4),
        (3, "Error", 9),
        (5, "Completed", 9),
    ]
    reliability_df = jobs.run_reliability(
        spark, run_log(tmp_path, *start_events, *end_events)
    )
    assert collect_sorted_rows(reliability_df) == [
        ("bundled", day(-6).date(), 4, 2, 1, 1, 0.5, 1.5, 4.0)
    ]


def test_product_identity_is_transitive_across_feeds_and_ignores_invalid_barcodes(
    spark, tmp_path
):
    bundled_rows = [(8, BARCODE), (9, "96385074"), (9, "00000000"), (5, "00000000")]
    data_dir = write_tables(
        tmp_path,
        bundled_products=listings("stockcode barcode", *bundled_rows),
        results_products=listings(
            "product_id gtin", (1, f"0{BARCODE}"), (1, "0000 9638 5074")
        ),
    )
    assert collect_sorted_rows(jobs.product_identity(spark, data_dir)) == [
        ("bundled", 5, "bundled", 5, 1, 0),
        ("bundled", 8, "bundled", 8, 3, 2),
        ("bundled", 9, "bundled", 8, 3, 2),
        ("results", 1, "bundled", 8, 3, 2),
    ]
