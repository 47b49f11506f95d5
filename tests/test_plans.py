"""Tests that physical query plans scale to large inputs."""

from __future__ import annotations

import re

import pytest

from aislemill import jobs
from aislemill.sources import responses


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(job_name):
        getattr(jobs, job_name)(spark, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "category_tree",
        "flatten_records",
        "infer_table_schemas",
        "match_by_name",
        "overlapping_runs",
        "plan_template_requests",
        "rival_price_asof",
        "run_log_entries",
        "run_reliability",
        "was_price_check",
    ],
)
def test_plan_has_no_python_udf_nested_loop_join_or_single_partition(plan_of, name):
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan_of(name)
    )


@pytest.mark.parametrize(
    "name", ["scan_products_bundled", "scan_products_results", "flatten_records"]
)
def test_pages_are_parsed_once_and_only_duplicate_requests_are_shuffled(
    plan_of, monkeypatch, name
):
    # Simulate a large input, which already has enough splits and needs no repartitioning.
    monkeypatch.setattr(responses, "lacks_splits", lambda scan: False)
    plan = plan_of(name)
    assert "GreaterThan(page,0)" in plan
    assert (plan.count("parseJson(_text"), plan.count("from_json(body")) == (1, 0)
    operator_tree = plan.partition("\n\n")[0]
    assert re.findall(r"LeftAnti|LeftSemi|\bExchange", operator_tree) == [
        "LeftAnti",
        "Exchange",
        "LeftSemi",
    ]


@pytest.mark.parametrize(
    "name",
    ["failure_bursts", "pack_shrinkage", "promotion_spells", "store_price_spread"],
)
def test_sequence_reports_shuffle_once_and_prune_wide_columns(plan_of, name):
    plan = plan_of(name)
    assert count_shuffles(plan) == 1
    assert not re.search(r"ReadSchema:.*\b(body|name):", plan)


@pytest.mark.parametrize("name", ["best_value_products", "brand_share"])
def test_top_n_limit_is_applied_before_the_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d, Partial", plan_of(name))
