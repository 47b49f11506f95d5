"""Reports derived from category lists: the crawl plan, the category hierarchy and changes over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import Feed, union_feeds
from aislemill.functions.json_parsing import unfold_variant_sql
from aislemill.functions.json_values import nesting_levels
from aislemill.operators.changes import diff_consecutive_versions
from aislemill.operators.evaluation import spread
from aislemill.sinks.namespace import Namespace
from aislemill.sources.categories import (
    add_kept_flag,
    assign_table_names,
    parse_lists,
    scan_categories,
)
from aislemill.sources.tables import read_table
from aislemill.storage import materialize


def plan_categories(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each crawl's top-level categories with their ``kept`` flag and target raw table.

    ``collides`` flags kept categories of the same crawl that map to the same table name. Lists
    that cannot be parsed are reported in the ``unreadable_lists`` table.
    """
    category_lists = read_table(spark, data_dir, "category_lists")
    invalid_lists = union_feeds(lambda feed: parse_lists(category_lists, feed)).where(
        "verdict != 'ok'"
    )
    Namespace.for_job(spark, "categories", target).report(
        "unreadable_lists", invalid_lists.drop("nodes")
    )

    def get_feed_categories(feed: Feed) -> DataFrame:
        # Only POST bodies need the description.
        description = F.when(F.lit(feed.method == "POST"), F.col("label"))
        return add_kept_flag(scan_categories(category_lists, feed), feed).withColumn(
            "description", description
        )

    return assign_table_names(union_feeds(get_feed_categories)).select(
        "crawl_id",
        "category_pos",
        "feed",
        "slug",
        "node_id",
        "description",
        "kept",
        "ordinal",
        "table_name",
        "collides",
    )


def category_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's categories at every depth, with their path and descendant count."""
    category_lists = spread(read_table(spark, data_dir, "category_lists"))
    nodes = union_feeds(lambda feed: _flatten_category_tree(category_lists, feed))
    # Emit a row for the node itself and for each ancestor, whose position is a prefix of the node's.
    ancestor_rows = nodes.selectExpr(
        "*", "explode(sequence(1, depth)) AS level"
    ).selectExpr(
        "crawl_id",
        "substring_index(position, '.', level) AS position",
        "level AS depth",
        "if(level = depth, slug, NULL) AS slug",
        "if(level = depth, path, NULL) AS path",
    )
    return ancestor_rows.groupBy("crawl_id", "position", "depth").agg(
        F.max("slug").alias("slug"),
        F.max("path").alias("path"),
        F.expr("count(*) - 1 AS descendants"),
    )


def _flatten_category_tree(category_lists: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per node, traversing each top-level category breadth-first within its row."""

    def build_node_sql(node: str, position: str, depth: str, path_prefix: str) -> str:
        slug_sql = f"try_variant_get({node}, '$.{feed.slug_key}', 'string')"
        children_sql = unfold_variant_sql(
            f"try_variant_get({node}, '$.{feed.children_key}')"
        )
        return f"""named_struct(
            'position', {position}, 'depth', {depth}, 'slug', {slug_sql}, 'path', concat_ws('', {path_prefix}, {slug_sql}),
            'children', transform(try_cast({children_sql} AS ARRAY<VARIANT>), below -> {unfold_variant_sql("below")}))"""

    child_sql = build_node_sql(
        "child",
        "concat_ws('.', parent.position, place)",
        "parent.depth + 1",
        "parent.path || '/'",
    )
    next_level_sql = f"transform(element_at(levels, -1), parent -> transform(parent.children, (child, place) -> {child_sql}))"
    root_sql = build_node_sql("node", "string(index)", "1", "''")
    append_level_sql = (
        f"(levels, level) -> levels || array(flatten(array_compact({next_level_sql})))"
    )
    all_nodes = F.expr(
        f"flatten(aggregate(_levels, array(array({root_sql})), {append_level_sql}))"
    )
    roots = parse_lists(category_lists, feed).select(
        "crawl_id", F.posexplode("nodes").alias("index", "node")
    )
    roots = roots.withColumn("_levels", nesting_levels("node"))
    return roots.select("crawl_id", F.inline(all_nodes)).drop("children")


def category_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect top-level categories added, removed or renamed since a store's previous valid list."""
    category_lists = read_table(spark, data_dir, "category_lists")
    series_key = ["feed", "store_id"]
    version_cols = ["fetched_at", "crawl_id"]
    labels = (
        union_feeds(lambda feed: scan_categories(category_lists, feed, keep_empty=True))
        .groupBy(*series_key, *version_cols, "slug")
        .agg(F.min_by("label", "category_pos").alias("label"))
    )
    changes = diff_consecutive_versions(
        materialize(labels), series_key, version_cols, "slug", "label", "renamed"
    )
    return changes.selectExpr(
        "crawl_id",
        "slug",
        "feed",
        "store_id",
        "previous.crawl_id AS previous_crawl_id",
        "change",
        "old_value AS old_label",
        "new_value AS new_label",
    )
