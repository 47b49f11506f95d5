"""Parse category lists, the first responses fetched in a crawl."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislemill.feeds import Feed
from aislemill.functions.json_values import get_as_text, elements
from aislemill.functions.naming import table_name
from aislemill.operators.evaluation import with_columns_evaluated_once
from aislemill.operators.latest import get_latest_records
from aislemill.sources.responses import document_path, verdict, with_document


def get_final_lists(lists: DataFrame) -> DataFrame:
    """Return each crawl's latest category list response. There are several only after a retry."""
    return get_latest_records(lists, ["crawl_id", "feed"], ["fetched_at"])


def parse_lists(lists: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's category lists, adding a ``verdict`` and, if it is ok, the top-level ``nodes``."""
    parsed_df = with_document(lists.where(F.col("feed") == feed.name))
    parsed_df = with_columns_evaluated_once(
        parsed_df, nodes=elements("document", document_path(feed.categories_path))
    )
    return parsed_df.withColumn("verdict", verdict("nodes IS NOT NULL")).drop(
        "document"
    )


def scan_categories(
    lists: DataFrame, feed: Feed, keep_empty: bool = False
) -> DataFrame:
    """Explode each valid list into one row per top-level category, including duplicates.

    With ``keep_empty``, a valid list without categories produces one row with null category columns.
    """
    passthrough_cols = [
        name for name in lists.columns if name not in ("status", "body")
    ]
    explode = F.posexplode_outer if keep_empty else F.posexplode
    nodes_df = parse_lists(lists, feed).where("verdict = 'ok'")
    nodes_df = nodes_df.select(
        *passthrough_cols, explode("nodes").alias("category_pos", "node")
    )
    node_id = (
        get_as_text("node", f"$.{feed.node_key}")
        if feed.node_key
        else F.lit(None).cast("string")
    )
    return with_columns_evaluated_once(
        nodes_df,
        slug=get_as_text("node", f"$.{feed.slug_key}"),
        node_id=node_id,
        label=get_as_text("node", f"$.{feed.label_key}"),
    ).drop("node")


def add_kept_flag(categories_df: DataFrame, feed: Feed) -> DataFrame:
    """Add a ``kept`` flag, which is false if the slug is null or excluded by the feed."""
    is_included = ~F.col("slug").isin(*feed.excluded_slugs)
    return categories_df.withColumn("kept", F.isnotnull("slug") & is_included)


def get_kept_categories(lists: DataFrame, feed: Feed) -> DataFrame:
    """Return the top-level categories whose products a crawl fetches."""
    return add_kept_flag(scan_categories(lists, feed), feed).where("kept").drop("kept")


def assign_table_names(categories_df: DataFrame) -> DataFrame:
    """Add ``ordinal``, ``table_name`` and ``collides`` to the kept categories of each crawl.

    A crawl's categories all come from one list, so no window partition is larger than one response row.
    """
    is_kept = F.col("kept")
    position_window = Window.partitionBy("crawl_id").orderBy("category_pos")
    table_name_window = Window.partitionBy("crawl_id", F.lower("table_name"))
    named_df = categories_df.withColumns(
        {
            "ordinal": F.when(is_kept, F.count_if(is_kept).over(position_window)).cast(
                "int"
            ),
            "table_name": F.when(is_kept, table_name("slug")),
        }
    )
    return named_df.withColumn(
        "collides", F.when(is_kept, F.count("ordinal").over(table_name_window) > 1)
    )
