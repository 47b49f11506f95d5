"""Compare approximate results with exact values and evaluate models on held-out data."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from itertools import combinations
from random import Random

import numpy as np
import pytest

from aislemill import jobs
from aislemill.plans.learning.categories import categorize
from aislemill.plans.learning.matches import MATCH_FEATURES
from aislemill.plans.learning.scorer import LinearScorer
from aislemill.plans.learning.zones import cluster_1d
from aislemill.plans.pricing.value import QUANTILES
from aislemill.sinks.namespace import Namespace
from tests.support.captures import get_nested, group_rows
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import rows_of, run_sql, write_tables

PRICED_PRODUCTS_SQL = """(
    SELECT DISTINCT * FROM bundled_products
    WHERE stockcode IS NOT NULL AND isfinite(instore_price) AND instore_price > 0)"""


@pytest.fixture(params=["sample_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_roc_auc(scored_df, label_col):
    rows = scored_df.collect()
    positive_scores, negative_scores = (
        np.array([row.score for row in rows if row[label_col] is label])
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def compute_within_cluster_sse(clusters):
    return sum(np.var(values) * len(values) for values in clusters)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    listings = [
        ("bundled", row, row["instore_price"])
        for row in rows_of(data_dir, "bundled_products")
    ]
    listings += [
        ("results", row, get_nested(row, "pricing", "now"))
        for row in rows_of(data_dir, "results_products")
    ]
    distinct_listings = {
        (feed, row["slug"], row["record_id"], p)
        for feed, row, p in listings
        if 0 < (p or 0) < math.inf
    }
    groups = group_rows(distinct_listings, 0, 1)
    estimates = jobs.approx_price_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        prices = sorted(price for *_, price in groups[row.feed, row.slug])
        assert row.records == len(prices)
        for column, quantile in QUANTILES.items():
            min_rank, max_rank = bisect_left(prices, row[column]) + 1, bisect_right(
                prices, row[column]
            )
            assert any(
                abs(rank - quantile * len(prices)) <= 0.005 * len(prices) + 1
                for rank in range(min_rank, max_rank + 1)
            )


@pytest.mark.parametrize("tables", ["large_tables", "odd_tables"])
def test_approx_range_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = """
        SELECT slug, date_trunc('week', run_at)::DATE AS week, count(DISTINCT stockcode) AS products,
            count(DISTINCT (store_id, stockcode)) AS listings
        FROM bundled_products WHERE stockcode IS NOT NULL GROUP BY CUBE (1, 2)"""
    exact_counts = group_rows(run_sql(data_dir, query), "slug", "week")
    estimates = group_rows(
        jobs.approx_range_counts(spark, data_dir).collect(), "slug", "week"
    )
    assert estimates.keys() == exact_counts.keys()
    for key, (row,) in estimates.items():
        for column in ("products", "listings"):
            assert row[column] == pytest.approx(
                exact_counts[key][0][column], rel=0.05, abs=2
            )


@pytest.mark.parametrize("tables", ["large_tables", "odd_tables"])
def test_finds_all_similar_store_pairs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    query = """
        WITH ranges AS (
            SELECT *, count(*) OVER (PARTITION BY store_id) AS size
            FROM (SELECT DISTINCT store_id, stockcode FROM bundled_products WHERE stockcode IS NOT NULL))
        SELECT a.store_id AS store_a, b.store_id AS store_b, count(*) AS shared,
            shared / (a.size + b.size - shared) AS jaccard
        FROM ranges a JOIN ranges b ON a.stockcode = b.stockcode AND a.store_id < b.store_id
        GROUP BY 1, 2, a.size, b.size HAVING jaccard >= 0.75"""
    assert_same_rows(
        jobs.similar_store_ranges(spark, data_dir), run_sql(data_dir, query)
    )


def test_price_levels_are_exact_and_zones_are_ordered_by_level(spark, data_dir):
    query = f"""
        WITH usual AS (
            SELECT store_id, stockcode, list_sort(list(instore_price))[count(*) // 2 + 1] AS price
            FROM {PRICED_PRODUCTS_SQL} GROUP BY store_id, stockcode
        ), ratios AS (
            SELECT store_id, price / exp(avg(ln(price)) OVER product) AS ratio FROM usual
            WINDOW product AS (PARTITION BY stockcode) QUALIFY count(*) OVER product > 1)
        SELECT store_id, count(*) AS products, geomean(ratio) AS price_level FROM ratios GROUP BY store_id"""
    stores_df = jobs.cluster_price_zones(spark, data_dir)
    assert_same_rows(stores_df.drop("zone"), run_sql(data_dir, query))
    zones = [row.zone for row in stores_df.orderBy("price_level").collect()]
    assert zones == sorted(zones) and set(zones) == {1, 2, 3, 4}


@pytest.mark.parametrize(
    "values",
    [[2.0] * 3, [1.0, 1.0, 5.0], [Random(n).expovariate(1) for n in range(25)]],
)
def test_cluster_1d_minimizes_within_cluster_sse(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value double")
    clusters = group_rows(cluster_1d(df, "value", 4, "zone").collect(), "zone")
    num_clusters = min(4, len(set(values)))
    candidate_splits = combinations(range(1, len(values)), num_clusters - 1)
    min_sse = min(
        compute_within_cluster_sse(np.split(np.sort(values), split_points))
        for split_points in candidate_splits
    )
    assert sorted(clusters) == [(zone + 1,) for zone in range(num_clusters)]
    assert compute_within_cluster_sse(
        [row.value for row in rows] for rows in clusters.values()
    ) == pytest.approx(min_sse)


def test_predict_category_assigns_labels_and_predicts_only_training_categories(
    spark, data_dir
):
    query = """
        SELECT 'bundled' AS feed, stockcode AS product_key, slug AS label, stockcode % 5 = 0 AS held_out
        FROM bundled_products WHERE stockcode IS NOT NULL GROUP BY stockcode, slug
        QUALIFY row_number() OVER (PARTITION BY stockcode ORDER BY count(DISTINCT record_id) DESC, slug) = 1
        UNION SELECT 'results', product_id, NULL, false FROM results_products WHERE product_id IS NOT NULL"""
    products_df = jobs.predict_category(spark, data_dir)
    assert_same_rows(products_df.drop("predicted"), run_sql(data_dir, query))
    train_df = products_df.where("label IS NOT NULL AND NOT held_out")
    assert set(collect_sorted_rows(products_df, "predicted")) <= set(
        collect_sorted_rows(train_df, "label")
    )


@pytest.mark.parametrize(
    ("tables", "accuracy"), [("sample_tables", 0.85), ("large_tables", 0.9)]
)
def test_category_model_meets_accuracy_threshold_on_held_out_products(
    spark, request, tmp_path, tables, accuracy
):
    held_out_df = jobs.predict_category(
        spark, request.getfixturevalue(tables), str(tmp_path)
    ).where("held_out")
    assert (
        held_out_df.where("predicted = label").count() >= accuracy * held_out_df.count()
    )
    model_df = Namespace.for_job(spark, "models", str(tmp_path)).read("category_model")
    new_products_df = spark.createDataFrame(
        [("Cat Litter",), ("CAT LITTER",)], "name string"
    )
    assert (
        collect_sorted_rows(categorize(new_products_df, model_df), "predicted")
        == [("pet",)] * 2
    )


def test_match_model_scores_every_held_out_pair(spark, data_dir):
    query = """
        SELECT stockcode, product_id, arg_max(is_match, label_id) AS is_match FROM match_labels
        SEMI JOIN bundled_products USING (stockcode) SEMI JOIN results_products USING (product_id)
        WHERE is_match IS NOT NULL AND stockcode % 5 = 0 GROUP BY stockcode, product_id"""
    pairs_df = jobs.learn_product_match(spark, data_dir)
    assert_same_rows(
        pairs_df.where("score BETWEEN 0 AND 1").drop("score"), run_sql(data_dir, query)
    )


@pytest.mark.parametrize(
    ("tables", "area"), [("sample_tables", 0.9), ("large_tables", 0.93)]
)
def test_match_model_meets_auc_threshold(spark, request, tmp_path, tables, area):
    pairs_df = jobs.learn_product_match(
        spark, request.getfixturevalue(tables), str(tmp_path)
    )
    assert compute_roc_auc(pairs_df, "is_match") >= area
    assert (
        LinearScorer.load(spark, str(tmp_path / "models/match_model.json")).features
        == MATCH_FEATURES
    )


def test_promotion_model_scores_every_product_in_latest_two_weeks(spark, data_dir):
    query = f"""
        SELECT stockcode, date_trunc('week', run_at - INTERVAL 2 DAY)::DATE + 2 AS offer_week,
            2 * count(*) FILTER (isfinite(instore_was_price) AND instore_was_price > instore_price)
                > count(*) AS on_offer
        FROM {PRICED_PRODUCTS_SQL} GROUP BY 1, 2 QUALIFY dense_rank() OVER (ORDER BY offer_week DESC) <= 2"""
    predictions_df = jobs.predict_promotion(spark, data_dir)
    assert_same_rows(
        predictions_df.where("score BETWEEN 0 AND 1").drop("score"),
        run_sql(data_dir, query),
    )


@pytest.mark.parametrize("tables", ["sample_tables", "large_tables"])
def test_promotion_model_meets_auc_threshold_on_held_out_weeks(spark, request, tables):
    assert (
        compute_roc_auc(
            jobs.predict_promotion(spark, request.getfixturevalue(tables)), "on_offer"
        )
        >= 0.8
    )


def test_promotion_score_has_no_leakage_from_target_week(spark, odd_tables, tmp_path):
    records = rows_of(odd_tables, "bundled_products")
    last_day = max(row["run_at"] for row in records).date()
    modified_records = [
        row | {"instore_was_price": 500.0} if row["run_at"].date() == last_day else row
        for row in records
    ]
    before_df = jobs.predict_promotion(spark, odd_tables).drop("on_offer")
    after_df = jobs.predict_promotion(
        spark, write_tables(tmp_path, bundled_products=modified_records)
    )
    assert_same_rows(after_df.drop("on_offer"), before_df.toArrow().to_pylist())


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([True, True], 1.0), ([False], 0.0)]
)
def test_scorer_handles_empty_or_single_class_training_data(
    spark, tmp_path, labels, score
):
    train_df = spark.createDataFrame(
        list(enumerate(labels)), "id bigint, label boolean"
    )
    LinearScorer.fit(train_df, {"id": "id"}, "label").save(
        spark, str(tmp_path / "model.json")
    )
    assert spark.range(1).select(
        LinearScorer.load(spark, str(tmp_path / "model.json")).score()
    ).first() == (score,)
