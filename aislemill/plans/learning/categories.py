"""Classification of products into the bundled retailer's categories using only their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislemill.feeds import BUNDLED_FEED
from aislemill.functions.text import words
from aislemill.operators.groups import join_adaptively, join_per_group
from aislemill.operators.latest import get_latest_records
from aislemill.sinks.namespace import Namespace
from aislemill.sources.listings import PRODUCT_KEY, RECENCY_ORDER, read_all_listings
from aislemill.storage import materialize

# One in every N products is held out from training to measure accuracy.
HOLDOUT_MODULUS = 5


def _tokenize_names(products: DataFrame) -> DataFrame:
    """Tokenize names, adding an empty token that occurs under all labels so every label is scored."""
    return products.withColumn(
        "words", F.sort_array(F.array_distinct(F.array_append(words("name"), "")))
    )


def fit_category_model(products: DataFrame) -> DataFrame:
    """Fit a classifier that predicts ``label`` from ``name``, returned as one row per ``word``.

    Uses complement naive Bayes (Rennie et al., ICML 2003) to avoid bias toward large categories.
    Each in-vocabulary token adds a label's ``bonus`` to that label's score, plus the token's
    ``gain`` if it occurred under that label.
    """
    tokens = _tokenize_names(products).select("label", F.explode("words").alias("word"))
    token_counts = materialize(tokens.groupBy("label", "word").count())
    vocab_size, total_tokens = token_counts.selectExpr(
        "count(DISTINCT word)", "zeroifnull(sum(count))"
    ).first()
    label_weights = token_counts.groupBy("label").agg(
        F.ln(vocab_size + total_tokens - F.sum("count")).alias("bonus")
    )
    # Each window partition has at most one row per label.
    smoothed_count = F.sum("count").over(Window.partitionBy("word")) + 1
    token_weights = join_per_group(token_counts, label_weights, ["label"]).withColumn(
        "gain", F.ln(smoothed_count / (smoothed_count - F.col("count")))
    )
    return token_weights.groupBy("word").agg(
        F.collect_list(F.struct("label", "gain", "bonus")).alias("labels")
    )


def categorize(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``predicted`` category for each product's ``name``, or null if the model has no labels."""
    tokenized_df = _tokenize_names(products)
    matched_tokens = join_per_group(
        tokenized_df.select("words").distinct().withColumn("word", F.explode("words")),
        model,
        ["word"],
    )
    predictions = (
        matched_tokens.groupBy("words")
        .agg(
            F.count("*").alias("known"),
            F.flatten(F.collect_list("labels")).alias("labels"),
        )
        .select("words", "known", F.inline("labels"))
        .groupBy("words", "label")
        .agg(F.expr("round(sum(gain) + max(known * bonus), 9) AS score"))
        .groupBy("words")
        .agg(F.expr("min_by(label, struct(-score, label)) AS predicted"))
    )
    return join_adaptively(tokenized_df, predictions, ["words"], "left").select(
        *products.columns, "predicted"
    )


def predict_category(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict a bundled category for both retailers' products, and save the ``category_model`` table.

    A bundled product's label is the category in which it was listed most often.
    """
    listings = read_all_listings(spark, data_dir).where("product_key IS NOT NULL")
    latest_names = get_latest_records(
        listings.select(*PRODUCT_KEY, *RECENCY_ORDER, "name"),
        PRODUCT_KEY,
        RECENCY_ORDER,
    )
    labels = (
        listings.where(F.col("feed") == BUNDLED_FEED.name)
        .groupBy(*PRODUCT_KEY, "slug")
        .agg(F.count_distinct("record_id").alias("records"))
        .groupBy(*PRODUCT_KEY)
        .agg(F.expr("min_by(slug, struct(-records, slug)) AS label"))
    )
    holdout_sql = (
        f"label IS NOT NULL AND product_key % {HOLDOUT_MODULUS} = 0 AS held_out"
    )
    products = latest_names.join(labels, PRODUCT_KEY, "left")
    products = materialize(
        products.selectExpr(*PRODUCT_KEY, "label", holdout_sql, "name")
    )
    model = fit_category_model(products.where("label IS NOT NULL AND NOT held_out"))
    saved_model = Namespace.for_job(spark, "models", target).replace(
        "category_model", model
    )
    return categorize(products, saved_model).drop("name")
