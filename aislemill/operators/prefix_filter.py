"""Exact Jaccard join for small token sets, using prefix filtering (Xiao et al., WWW 2008).

With tokens sorted by ascending frequency, the first tokens that two similar sets share fall in a
short prefix of both, and an even shorter one in the smaller set. Those tokens form a signature, and
only sets that share a signature are compared, so very common tokens generate no candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislemill.operators.evaluation import with_columns_evaluated_once
from aislemill.operators.groups import join_per_group
from aislemill.operators.tiles import tiled_join
from aislemill.storage import materialize

# Maximum left set size for two-token signatures. Larger sets would generate too many token pairs.
PAIR_SIGNED_TOKENS = 16


def set_similarity_join(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Join left and right sets in the same block whose Jaccard similarity is at least ``threshold``.

    Args:
        left: The columns ``set_id``, ``block``, ``tokens`` (an array of distinct values) and any others.
        right: The same columns. Both inputs are read twice.

    Returns:
        The matched rows as the structs ``left`` and ``right``, with their tokens reordered, and
        their ``similarity``.
    """
    combined = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )
    sets = materialize(_sort_tokens_by_frequency(combined))
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    candidates = tiled_join(
        _explode_signatures(sets, True, min_similarity),
        _explode_signatures(sets, False, min_similarity),
        "key",
        "`left`.set_id",
    )
    left_size = "size(`left`.tokens)"
    right_size = "size(`right`.tokens)"
    first_shared_tokens = (
        f"slice(shared, 1, if({left_size} > {PAIR_SIGNED_TOKENS}, 1, 2))"
    )
    similarity = (
        f"size(shared) / ({left_size} + {right_size} - size(shared)) AS similarity"
    )
    # A pair can match on several signatures, so deduplicate by keeping only the first.
    return (
        with_columns_evaluated_once(
            candidates, shared=F.array_intersect("left.tokens", "right.tokens")
        )
        .where("`left`.block = `right`.block AND left_signature = right_signature")
        .where(f"left_signature.left_is_smaller = ({left_size} <= {right_size})")
        .where(f"left_signature.tokens = {first_shared_tokens}")
        .selectExpr("`left`", "`right`", similarity)
        .where(F.col("similarity") >= threshold)
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's tokens by ascending frequency within its block."""
    other_columns = [name for name in sets.columns if name != "tokens"]
    occurrences = sets.select(*other_columns, F.explode("tokens").alias("token"))
    token_counts = occurrences.groupBy("block", "token").count()
    sorted_tokens = F.expr(
        "sort_array(collect_list(struct(count, token))).token AS tokens"
    )
    return (
        join_per_group(occurrences, token_counts, ["block", "token"])
        .groupBy(*other_columns)
        .agg(sorted_tokens)
    )


def _explode_signatures(
    sets: DataFrame, is_left: bool, threshold: Fraction
) -> DataFrame:
    """Return one row per signature for one side, treating each set as both the smaller and larger of a pair."""
    side = "left" if is_left else "right"
    size = "size(tokens)"
    if is_left:
        min_left_size = max_left_size = size
    else:
        min_left_size = _ceil_fraction_sql(size, threshold)
        max_left_size = _ceil_fraction_sql(size, 1 / threshold)
    use_pairs = f"{min_left_size} <= {PAIR_SIGNED_TOKENS}"
    use_singles = f"{max_left_size} > {PAIR_SIGNED_TOKENS}"

    def build_signatures_sql(is_smaller: bool) -> str:
        min_overlap = _ceil_fraction_sql(
            size, 2 * threshold / (1 + threshold) if is_smaller else threshold
        )
        prefix_length = f"({size} - {min_overlap} + 1)"
        singles = f"transform(slice(tokens, 1, {prefix_length}), token -> array(token))"
        pairs = f"""flatten(transform(slice(tokens, 1, {prefix_length}), (token, i) ->
            transform(slice(tokens, i + 2, {prefix_length} - i), other -> array(token, other))))"""
        return f"""transform(
            concat(if({use_singles} OR {min_overlap} = 1, {singles}, array()), if({use_pairs}, {pairs}, array())),
            chosen -> named_struct('tokens', chosen, 'left_is_smaller', {is_smaller == is_left}))"""

    side_sets = sets.where(F.col("is_left") == is_left).drop("is_left")
    signatures = f"concat({build_signatures_sql(True)}, {build_signatures_sql(False)})"
    exploded = side_sets.selectExpr(
        f"struct(*) AS `{side}`", f"explode({signatures}) AS {side}_signature"
    )
    return exploded.withColumn("key", F.xxhash64(f"{side}.block", f"{side}_signature"))


def _ceil_fraction_sql(size: str, fraction: Fraction) -> str:
    """Return SQL for ``ceil(size * fraction)`` using exact integer arithmetic."""
    return f"int(({size} * {fraction.numerator}L + {fraction.denominator - 1}) div {fraction.denominator})"
