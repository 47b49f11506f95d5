"""Per-feed configuration that lets both product feeds share one code path."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Replaced with the crawl's store ID in feed URLs and request headers.
STORE_PLACEHOLDER = "{store_id}"


@dataclass(frozen=True)
class Feed:
    """JSON layout and ingestion rules for a retailer's feed.

    Attributes:
        categories_path: JSON path to the top-level categories in a category list.
        total_path: JSON path to the category's total record count in a page.
        items_path: JSON path to the records, or bundles of records, in a page.
        bundle_key: Key of the records within a bundle; None if the feed has no bundles.
        product_type: The ``_type`` value that distinguishes products from ads; None keeps all records.
        on_count_error: Whether a failed count request fails the crawl or skips the category.
    """

    name: str
    categories_path: str
    slug_key: str
    label_key: str
    node_key: str | None
    children_key: str
    excluded_slugs: tuple[str, ...]
    method: Literal["GET", "POST"]
    page_size: int
    total_path: str
    items_path: str
    bundle_key: str | None
    product_key: str
    product_type: str | None
    abbreviates_columns: bool
    on_count_error: Literal["fail", "skip"]
    category_url: str
    product_url: str

    @property
    def pages_table(self) -> str:
        """Name of the table that stores this feed's captured pages."""
        return f"{self.name}_pages"


BUNDLED_FEED = Feed(
    name="bundled",
    categories_path="ListTopLevelPiesCategories.Categories",
    slug_key="UrlFriendlyName",
    label_key="Description",
    node_key="NodeId",
    children_key="Children",
    excluded_slugs=("specials", "front-of-store", "mother-s-day"),
    method="POST",
    page_size=24,
    total_path="TotalRecordCount",
    items_path="Bundles",
    bundle_key="Products",
    product_key="Stockcode",
    product_type=None,
    abbreviates_columns=True,
    on_count_error="fail",
    category_url="https://bundled.example/list",
    product_url="https://bundled.example/browse",
)

RESULTS_FEED = Feed(
    name="results",
    categories_path="catalogGroupView",
    slug_key="seoToken",
    label_key="name",
    node_key=None,
    children_key="catalogGroupView",
    excluded_slugs=("dropped-locked", "back-to-school"),
    method="GET",
    page_size=48,
    total_path="pageProps.searchResults.noOfResults",
    items_path="pageProps.searchResults.results",
    bundle_key=None,
    product_key="id",
    product_type="PRODUCT",
    abbreviates_columns=False,
    on_count_error="skip",
    category_url="https://results.example/list",
    product_url="https://results.example/browse/",
)

FEEDS = {feed.name: feed for feed in (BUNDLED_FEED, RESULTS_FEED)}


def union_feeds(build_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union the results of ``build_df`` for all feeds, tagging each row with a ``feed`` column."""
    dfs = [
        build_df(feed).withColumn("feed", F.lit(feed.name)) for feed in FEEDS.values()
    ]
    return reduce(DataFrame.unionByName, dfs)
