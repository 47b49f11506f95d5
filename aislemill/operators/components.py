"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislemill.operators.groups import SkewAwareGroups
from aislemill.storage import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of an undirected graph with the minimum node id in its ``component``.

    Each step merges every node into its lowest-ranked neighbour, until no edges remain. Nodes are
    ranked by id as long as that halves the edge count, which collapses stars and cliques in one
    step. Otherwise they are ranked by a hash that is reseeded each step. This shrinks any graph,
    including a long chain, by a constant factor, so the number of steps is logarithmic.

    Args:
        edges: An edge list with integer columns ``a`` and ``b``. It is scanned several times.
    """
    steps: list[_ContractionStep] = []
    edge_count = edges.count()
    edges_halved = True
    used_hash_rank = False
    while edge_count or not steps:
        used_hash_rank |= not edges_halved
        rank = (
            F.col("component")
            if edges_halved
            else F.xxhash64("component", F.lit(len(steps)))
        )
        steps.append(_ContractionStep.merging(edges, rank))
        edges = steps[-1].contract(edges)
        remaining = edges.count()
        edge_count, edges_halved = remaining, 2 * remaining <= edge_count

    labels = steps.pop().merged
    for step in reversed(steps):
        labels = stage(step.relabel(step.merged, "component", labels))
    return _relabel_by_min_node(labels) if used_hash_rank else labels


@dataclass(frozen=True)
class _ContractionStep:
    """One contraction step: the ``node`` to ``component`` mapping and the high-degree nodes.

    Results are staged as tables so that their size statistics are accurate. A checkpoint would
    inherit a size estimate that is squared at each step.
    """

    merged: DataFrame
    hubs: SkewAwareGroups

    @classmethod
    def merging(cls, edges: DataFrame, rank: Column) -> _ContractionStep:
        endpoints = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
        candidates = endpoints.selectExpr("node", "explode(array(a, b)) AS component")
        representatives = candidates.groupBy("node").agg(
            F.min_by("component", rank).alias("component")
        )
        step = cls(stage(representatives), SkewAwareGroups.measure(endpoints, ["node"]))
        # Pointer jumping: following the representative's own representative halves the number of steps.
        return replace(
            step, merged=stage(step.relabel(step.merged, "component", step.merged))
        )

    def contract(self, edges: DataFrame) -> DataFrame:
        """Return the distinct edges that still connect two different components."""
        cross_edges = self.relabel(
            self.relabel(edges, "a", self.merged), "b", self.merged
        ).where("a != b")
        return stage(
            cross_edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    def relabel(self, df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
        joined = replace(self.hubs, keys=(column,)).join(
            df, labels.toDF(column, "label"), "left"
        )
        return joined.withColumn(column, F.coalesce("label", column)).select(
            *df.columns
        )


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    joined = SkewAwareGroups.measure(labels, ["component"]).join(labels, min_nodes)
    return stage(joined.selectExpr("node", "smallest AS component"))
