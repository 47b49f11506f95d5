"""Tests for the command-line interface."""

from __future__ import annotations

import uuid

import pytest

from aislemill import cli, jobs
from tests.support.compare import collect_sorted_rows
from tests.support.crawls import build_category_list_body, page_body, write_crawls


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def run(*args):
    return cli.main([str(arg) for arg in args])


def test_crawl_then_ingest(spark, tmp_path):
    (tmp_path / "list-7.json").write_text(build_category_list_body("pet"))
    (tmp_path / "page.json").write_text(page_body({"Name": "Cat Litter"}))
    (tmp_path / "crawls.csv").write_text("crawl_id,store_id\n1,7\n")
    url_args = (
        f"--category-url={tmp_path.as_uri()}/list-{{store_id}}.json",
        f"--product-url={tmp_path.as_uri()}/page.json",
    )
    captures_dir = tmp_path / "captures"
    assert (
        run(
            "crawl",
            "--feed=bundled",
            *url_args,
            "--crawls",
            tmp_path / "crawls.csv",
            "--output",
            captures_dir,
        )
        == 0
    )

    namespace = f"cli_{uuid.uuid4().hex}"
    assert (
        run(
            "ingest",
            "--feed=bundled",
            "--input",
            captures_dir,
            "--namespace",
            namespace,
            "--log-table=audit",
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.table(f"{namespace}.raw_PetProducts"), "store_id", "Name"
    ) == [(7, "Cat Litter")]
    assert collect_sorted_rows(spark.table(f"{namespace}.audit"), "run_status") == [
        ("Completed",),
        ("Started",),
    ]


def test_ingest_reports_failed_crawls_and_rejects_unsupported_load_methods(
    tmp_path, capsys
):
    data_dir = write_crawls(tmp_path / "in", (1, 7, {"pet": "{}"}))
    ingest_args = (
        "ingest",
        "--feed=bundled",
        "--input",
        data_dir,
        "--namespace=failing",
        "--location",
        tmp_path / "out",
    )
    with pytest.raises(SystemExit):
        run(*ingest_args, "--load-method=upsert")
    assert not (tmp_path / "out").exists()
    assert run(*ingest_args) == cli.EXIT_FAILED_CRAWLS
    assert "bad_shape: category pet page 0" in capsys.readouterr().out


def test_run_writes_result_and_refuses_to_overwrite(spark, odd_tables, tmp_path):
    assert run("run", "price_history", "--input", odd_tables, "--output", tmp_path) == 0
    with pytest.raises(SystemExit, match="earlier result"):
        run("run", "price_history", "--input", odd_tables, "--output", tmp_path)
    output_df = spark.read.parquet(str(tmp_path / "price_history.parquet"))
    assert collect_sorted_rows(output_df) == collect_sorted_rows(
        jobs.price_history(spark, odd_tables)
    )


def test_list_prints_all_jobs(capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs.JOBS
    )
