"""Command-line interface to crawl feeds, ingest captures, and run jobs by name."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from pathlib import Path
from typing import Any

from aislemill.feeds import FEEDS, Feed
from aislemill.jobs import JOBS, Job
from aislemill.plans.crawl.live import Crawler, make_live_fetcher
from aislemill.plans.load.feed_jobs import ingest_captures
from aislemill.plans.load.settings import IngestSettings
from aislemill.session import build_session
from aislemill.sinks.database import BATCH_SIZE, Database
from aislemill.sinks.namespace import LOAD_METHODS, Namespace
from aislemill.sinks.run_log import DEFAULT_LOG_TABLE
from aislemill.sources.fetch import DEFAULT_CONNECTIONS, http_transport
from aislemill.sources.tables import table_path
from aislemill.sources.templates import read_template_files
from aislemill.storage import Location

EXIT_FAILED_CRAWLS = 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    return options.command(options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aislemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Any) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    crawl = add_command("crawl", _crawl)
    ingest = add_command("ingest", _ingest)
    for feed_command in (crawl, ingest):
        feed_command.add_argument("--feed", required=True, choices=FEEDS)
        feed_command.add_argument(
            "--category-url", help="the list's address; may hold {store_id}"
        )
        feed_command.add_argument(
            "--product-url", help="the (base) address of pages; may hold {store_id}"
        )

    crawl.add_argument(
        "--crawls", required=True, help="CSV with the header crawl_id,store_id"
    )
    crawl.add_argument("--output", required=True, help="folder of the capture tables")
    crawl.add_argument(
        "--templates", help="folder of request template files <store_id>.json"
    )
    crawl.add_argument(
        "--headers", type=_json_file, default={}, help="JSON file of request headers"
    )
    crawl.add_argument(
        "--list-headers",
        type=_json_file,
        help="JSON file of other headers for the list",
    )
    crawl.add_argument(
        "--connections",
        type=int,
        default=DEFAULT_CONNECTIONS,
        help="most requests in flight",
    )
    crawl.add_argument(
        "--timeout", type=float, default=30.0, help="seconds to wait for an answer"
    )
    crawl.add_argument(
        "--retry", action="store_true", help="ask again for unusable lists and pages"
    )

    ingest.add_argument("--input", required=True, help="folder of the capture tables")
    ingest.add_argument(
        "--namespace", required=True, help="catalog namespace of the raw tables"
    )
    ingest.add_argument(
        "--location", help="the namespace's folder; by default in the warehouse"
    )
    ingest.add_argument("--load-method", choices=LOAD_METHODS, default=LOAD_METHODS[0])
    ingest.add_argument("--log-table", default=DEFAULT_LOG_TABLE)
    ingest.add_argument("--jdbc-url", help="also copy the raw tables to this database")
    ingest.add_argument(
        "--jdbc-properties", type=_json_file, default={}, help="JSON file with login"
    )
    ingest.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="rows per insert"
    )

    add_job_arguments(add_command("run", _run), JOBS)
    add_command("list", _list)
    return parser


def add_job_arguments(parser: argparse.ArgumentParser, jobs: Mapping[str, Job]) -> None:
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", help="folder for the result and the job's tables; else a preview"
    )


def run_job(job: Job, data_dir: str, output: str | None) -> None:
    """Run a job and write its result to ``<output>/<job>.parquet``, or preview it if ``output`` is unset."""
    spark = build_session()
    if not output:
        job(spark, data_dir).show()
        return
    path = table_path(output, job.__name__)
    if Location(spark, path).exists():
        raise SystemExit(f"{path} holds an earlier result; choose another --output")
    job_kwargs = (
        {"target": output} if "target" in inspect.signature(job).parameters else {}
    )
    job(spark, data_dir, **job_kwargs).write.parquet(path)


def _json_file(path: str) -> dict[str, str]:
    """Load a JSON file. Passing secrets by file keeps them out of the process list and shell history."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _resolve_feed(options: argparse.Namespace) -> Feed:
    feed = FEEDS[options.feed]
    return replace(
        feed,
        category_url=options.category_url or feed.category_url,
        product_url=options.product_url or feed.product_url,
    )


def _crawl(options: argparse.Namespace) -> None:
    """Fetch a feed's category lists, counts and pages into capture tables, resuming if interrupted."""
    spark = build_session()
    feed = _resolve_feed(options)
    crawls_df = spark.read.csv(
        options.crawls, "crawl_id BIGINT, store_id BIGINT", header=True
    )
    crawls_df = crawls_df.selectExpr("*", f"'{feed.name}' AS feed")
    templates_df = (
        read_template_files(spark, options.templates) if options.templates else None
    )
    list_headers = (
        {} if options.list_headers is None else {feed.name: options.list_headers}
    )
    transport = http_transport(
        {feed.name: options.headers}, options.timeout, list_headers=list_headers
    )
    crawler = Crawler(
        spark,
        options.output,
        make_live_fetcher(transport, options.connections),
        retry=options.retry,
    )
    crawler.run(crawls_df, templates_df, [feed])


def _ingest(options: argparse.Namespace) -> int:
    """Load a feed's captured crawls into raw tables. Exits with 1 if any crawl failed."""
    database = None
    if options.jdbc_url:
        jdbc_properties = options.jdbc_properties
        database = Database(
            options.jdbc_url, options.namespace, jdbc_properties, options.batch_size
        )
    settings = IngestSettings(
        _resolve_feed(options), options.load_method, options.log_table, database
    )
    spark = build_session()
    location = (
        options.location
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/{options.namespace}"
    )
    result = ingest_captures(
        options.input, settings, Namespace(spark, options.namespace, location)
    )
    if result.failed.isEmpty():
        return 0
    result.failed.show(truncate=False)
    return EXIT_FAILED_CRAWLS


def _run(options: argparse.Namespace) -> None:
    """Run a job or report, and write its result as Parquet or show its first rows."""
    run_job(JOBS[options.job], options.input, options.output)


def _list(_: argparse.Namespace) -> None:
    """List all jobs with a one-line description."""
    for name, job in JOBS.items():
        print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")
