"""Shared pytest fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
from contextlib import nullcontext

import pytest

from aislemill.session import build_session
from tests.support.odd_tables import EdgeCaseTableGenerator
from tests.support.skew import everything_hot
from tests.support.tables import write_tables


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny jobs, too short to benefit from the JVM's C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    return get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(seed=7).build()
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=[nullcontext, everything_hot], ids=["even", "skewed"])
def any_groups(request):
    """Run a test once on the default code paths and once on the skew-handling paths."""
    with request.param():
        yield
