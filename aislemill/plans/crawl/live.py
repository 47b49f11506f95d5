"""Ingest the live feeds into the capture tables that all downstream jobs read."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import FEEDS, Feed, union_feeds
from aislemill.functions.paging import COUNT_PAGE, set_page_number
from aislemill.operators.evaluation import prevent_broadcast
from aislemill.operators.latest import get_earliest_records
from aislemill.plans.crawl.replay import RecordedSite, summarize_responses
from aislemill.plans.crawl.requests import (
    get_reported_totals,
    add_request_columns,
    expand_to_pages,
    format_store_url,
)
from aislemill.sources.categories import (
    get_final_lists,
    get_kept_categories,
    parse_lists,
)
from aislemill.sources.fetch import DEFAULT_CONNECTIONS, Transport, fetch
from aislemill.sources.responses import CATEGORY_KEY, REQUEST_KEY, summarize_pages
from aislemill.sources.tables import read_table, table_path
from aislemill.sources.templates import scan_templates
from aislemill.storage import Location, materialize, unique_folder_path, stage

# Adds status, body, fetched_at and received_at to a DataFrame of requests.
SiteFetcher = Callable[[DataFrame], DataFrame]


def make_live_fetcher(
    transport: Transport, connections: int = DEFAULT_CONNECTIONS
) -> SiteFetcher:
    """Create a fetcher that uses ``transport``, with at most ``connections`` concurrent requests."""
    return partial(fetch, transport=transport, connections=connections)


@dataclass(frozen=True)
class Crawler:
    """Fetches category lists, then counts, then pages, appending responses to the tables in ``folder``.

    Requests with a stored response are skipped, so an interrupted crawl resumes where it stopped.

    Attributes:
        site: The fetcher that executes requests, usually from :func:`make_live_fetcher`.
        commit_every: Approximate number of responses per commit, and so how many an interruption can lose.
        retry: Whether to retry each list and page whose latest stored response is invalid.
    """

    spark: SparkSession
    folder: str
    site: SiteFetcher
    commit_every: int = 100_000
    retry: bool = False

    def run(
        self,
        crawls: DataFrame,
        template_files: DataFrame | None = None,
        feeds: Iterable[Feed] = tuple(FEEDS.values()),
    ) -> None:
        """Run the ``crawls``, each specified by crawl_id, feed and store_id, and store the responses.

        For POST feeds, a store's templates override the default request body of their categories,
        and add categories that are missing or excluded from the category list.
        """
        feeds = list(feeds)
        list_requests = [_build_list_requests(crawls, feed) for feed in feeds]
        completed = self.captured("category_lists")
        if self.retry:
            completed = union_feeds(partial(parse_lists, completed)).where(
                "verdict = 'ok'"
            )
        self._capture(
            "category_lists",
            reduce(DataFrame.union, list_requests),
            completed.select("crawl_id"),
        )
        for feed in feeds:
            category_lists = get_final_lists(
                self.captured("category_lists").join(crawls, "crawl_id", "left_semi")
            )
            categories = materialize(
                _get_categories_with_templates(category_lists, template_files, feed)
            )
            self._capture_pages(feed, categories.withColumn("page", F.lit(COUNT_PAGE)))
            totals = get_reported_totals(self.captured(feed.pages_table), feed).drop(
                "store_id"
            )
            self._capture_pages(
                feed, expand_to_pages(categories.join(totals, CATEGORY_KEY))
            )

    def captured(self, table: str) -> DataFrame:
        """Read the responses stored in ``table`` so far, creating its directory if needed."""
        Location(self.spark, table_path(self.folder, table)).make_folder()
        return read_table(self.spark, self.folder, table)

    def _capture_pages(self, feed: Feed, pages: DataFrame) -> None:
        max_response_id = 0

        def assign_response_ids(responses: DataFrame) -> DataFrame:
            nonlocal max_response_id
            # Predicate pushdown lets the scan skip the files of all but the latest batch.
            new_responses = self.captured(feed.pages_table).where(
                F.col("response_id") > max_response_id
            )
            max_response_id = (
                new_responses.agg(F.max("response_id")).first()[0] or max_response_id
            )
            return responses.withColumn(
                "response_id", F.monotonically_increasing_id() + max_response_id + 1
            )

        template_payload = set_page_number(
            F.parse_json("template"), F.greatest("page", F.lit(1))
        )
        payload = F.coalesce(template_payload, "payload").alias("payload")
        requests = add_request_columns(pages, feed)
        requests = requests.select(
            *REQUEST_KEY, "feed", "store_id", "method", "url", payload
        )
        completed = self.captured(feed.pages_table)
        if self.retry:
            completed = summarize_pages(completed, feed).where("verdict = 'ok'")
        self._capture(
            feed.pages_table,
            requests,
            completed.select(*REQUEST_KEY),
            assign_response_ids,
        )

    def _capture(
        self,
        table: str,
        requests: DataFrame,
        completed_keys: DataFrame,
        postprocess: Callable[[DataFrame], DataFrame] = lambda responses: responses,
    ) -> None:
        """Send the requests not in ``completed_keys`` and append their responses in batches."""
        key_cols = completed_keys.columns
        output_cols = self.captured(table).columns
        pending = materialize(
            requests.join(completed_keys.distinct(), key_cols, "left_anti")
        )
        for batch in _iter_request_batches(pending, key_cols, self.commit_every):
            responses = postprocess(self.site(batch))
            responses.select(*output_cols).write.mode("append").parquet(
                table_path(self.folder, table)
            )


def fetch_pages_live(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    transport: Transport | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Rerun each crawl in ``category_lists`` into the ``captures`` directory and summarize the responses.

    Requests are sent over ``transport``. Without one, responses are replayed from the captures in
    ``data_dir``.
    """
    fetcher = (
        make_live_fetcher(transport, connections)
        if transport
        else RecordedSite(spark, data_dir)
    )
    crawler = Crawler(
        spark,
        f"{target}/captures" if target else unique_folder_path(spark, "captures"),
        fetcher,
    )
    crawls = get_final_lists(read_table(spark, data_dir, "category_lists").drop("body"))
    crawler.run(
        crawls.select("crawl_id", "feed", "store_id"),
        read_table(spark, data_dir, "request_templates"),
    )
    pages = union_feeds(lambda feed: crawler.captured(feed.pages_table))
    responses = pages.unionByName(
        crawler.captured("category_lists"), allowMissingColumns=True
    )
    return summarize_responses(responses, "store_id")


def _iter_request_batches(
    requests: DataFrame, key_cols: list[str], batch_size: int
) -> Iterator[DataFrame]:
    """Yield range-partitioned batches of about ``batch_size`` rows, each readable without a full scan."""
    num_batches = math.ceil(requests.count() / batch_size)
    if num_batches == 1:
        yield requests
    elif num_batches:
        partitioned = requests.repartitionByRange(num_batches, *key_cols).withColumn(
            "portion", F.spark_partition_id()
        )
        staged = stage(partitioned, "portion")
        yield from (
            staged.where(F.col("portion") == batch_id).drop("portion")
            for batch_id in range(num_batches)
        )


def _build_list_requests(crawls: DataFrame, feed: Feed) -> DataFrame:
    """Build one category list request per crawl of ``feed``."""
    return crawls.where(F.col("feed") == feed.name).select(
        "crawl_id",
        "feed",
        "store_id",
        F.lit("GET").alias("method"),
        format_store_url(feed.category_url).alias("url"),
        F.lit(None).cast("string").alias("payload"),
    )


def _get_categories_with_templates(
    category_lists: DataFrame, template_files: DataFrame | None, feed: Feed
) -> DataFrame:
    """Return each crawl's deduplicated categories, with their ``template`` as a JSON string, if any."""
    key_cols = [*CATEGORY_KEY, "feed", "store_id"]
    categories = get_earliest_records(
        get_kept_categories(category_lists, feed), key_cols, ["category_pos"]
    )
    if template_files is None or feed.method != "POST":
        return categories.withColumn("template", F.lit(None).cast("string"))
    templates = (
        scan_templates(template_files)
        .where("slug != ''")
        .groupBy("store_id", "slug")
        .agg(F.min_by(F.to_json("template"), "template_pos").alias("template"))
    )
    crawls = category_lists.where(F.col("feed") == feed.name).select(
        "crawl_id", "feed", "store_id"
    )
    return categories.join(
        crawls.join(prevent_broadcast(templates), "store_id"), key_cols, "full"
    )
