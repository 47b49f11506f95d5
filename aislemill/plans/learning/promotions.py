"""Prediction of next week's promotions from the periodicity of each product's past promotions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from aislemill.functions.prices import is_discounted
from aislemill.functions.times import offer_week_of
from aislemill.plans.learning.scorer import LinearScorer
from aislemill.sources.listings import read_shelf_prices
from aislemill.storage import materialize

HELD_OUT_WEEKS = 2
CYCLE_WEEKS = range(2, 9)

_OFFER_RATE = "(offered + 0.2D) / (seen + 1)"


def _cycle_feature_sql(cycle_weeks: int) -> str:
    """Build SQL for the excess offer rate in the current cycle phase, weighted by historical fit."""
    excess_offers = f"(offered_{cycle_weeks} - {_OFFER_RATE} * seen_{cycle_weeks})"
    confidence = f"(repeats_{cycle_weeks} + 1) / (repeats_{cycle_weeks} + breaks_{cycle_weeks} + 1)"
    return f"{confidence} * {excess_offers} / (seen_{cycle_weeks} + 0.5D)"


PROMOTION_FEATURES = {
    "offer_rate": _OFFER_RATE,
    "log_offer_rate": f"ln({_OFFER_RATE})",
    "on_offer_last_week": "ago_1",
    **{f"cycle_of_{weeks}": _cycle_feature_sql(weeks) for weeks in CYCLE_WEEKS},
}


def with_offer_history(weekly_df: DataFrame) -> DataFrame:
    """Add lag features and running counts over prior weeks, given one row per product and week.

    ``seen`` and ``offered`` count all prior weeks and those on offer; ``seen_N`` and ``offered_N``
    count only those in the same phase of an N-week cycle. ``ago_N`` is ``on_offer`` lagged N weeks.
    ``repeats_N`` counts offers that recurred after N weeks, and ``breaks_N`` counts weeks in which
    ``on_offer`` differed from ``ago_N``.
    """

    def product_window(*phase: Column) -> WindowSpec:
        return Window.partitionBy("stockcode", *phase).orderBy("number")

    def count_preceding(condition: str, *phase: Column) -> Column:
        return F.count_if(F.expr(condition)).over(
            product_window(*phase).rowsBetween(Window.unboundedPreceding, -1)
        )

    lag_cols = {
        f"ago_{n}": F.max("on_offer").over(product_window().rangeBetween(-n, -n))
        for n in (1, *CYCLE_WEEKS)
    }
    count_cols = {
        "seen": count_preceding("true"),
        "offered": count_preceding("on_offer"),
    }
    for n in CYCLE_WEEKS:
        phase = F.pmod("number", F.lit(n))
        count_cols[f"seen_{n}"] = count_preceding("true", phase)
        count_cols[f"offered_{n}"] = count_preceding("on_offer", phase)
        count_cols[f"repeats_{n}"] = count_preceding(f"on_offer AND ago_{n}")
        count_cols[f"breaks_{n}"] = count_preceding(f"on_offer != ago_{n}")
    indexed_df = weekly_df.withColumn(
        "number", F.expr("floor(unix_date(offer_week) / 7)")
    )
    return indexed_df.withColumns(lag_cols).withColumns(count_cols)


def predict_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's offer probability for the two latest weeks, training on the rest.

    A product is on offer in a week if most of its records are. Features use prior weeks only.
    """
    discount_flag = is_discounted(F.col("price"), F.col("was_price")).alias("reduced")
    weekly_df = (
        read_shelf_prices(spark, data_dir)
        .select(
            "record_id",
            "stockcode",
            offer_week_of("run_at").alias("offer_week"),
            discount_flag,
        )
        .distinct()
        .groupBy("stockcode", "offer_week")
        .agg(F.expr("2 * count_if(reduced) > count(*) AS on_offer"))
    )
    weekly_df = materialize(with_offer_history(weekly_df))
    latest_weeks = (
        weekly_df.select("offer_week")
        .distinct()
        .orderBy(F.desc("offer_week"))
        .take(HELD_OUT_WEEKS)
    )
    is_holdout = F.col("offer_week").isin([row.offer_week for row in latest_weeks])
    scorer = LinearScorer.fit(
        weekly_df.where(~is_holdout), PROMOTION_FEATURES, "on_offer"
    )
    return weekly_df.where(is_holdout).select(
        "stockcode", "offer_week", "on_offer", scorer.score()
    )
