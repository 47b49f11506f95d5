"""Product matching across retailers, trained on labelled pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.feeds import BUNDLED_FEED, RESULTS_FEED
from aislemill.functions.prices import is_valid_price
from aislemill.operators.groups import join_adaptively
from aislemill.plans.catalog.identity import build_match_attributes
from aislemill.plans.learning.categories import HOLDOUT_MODULUS
from aislemill.plans.learning.scorer import LinearScorer
from aislemill.sinks.namespace import Namespace
from aislemill.sources.listings import read_feed_listings
from aislemill.sources.quantities import with_pack_size
from aislemill.sources.tables import read_table
from aislemill.storage import materialize

_SHARED_TOKEN_COUNT = "size(array_intersect(own.tokens, rival.tokens))"

MATCH_FEATURES = {
    "name_similarity": f"try_divide({_SHARED_TOKEN_COUNT}, size(array_union(own.tokens, rival.tokens)))",
    "name_containment": f"try_divide({_SHARED_TOKEN_COUNT}, least(size(own.tokens), size(rival.tokens)))",
    "names_contradict": f"{_SHARED_TOKEN_COUNT} < least(size(own.tokens), size(rival.tokens))",
    "name_unknown": "size(own.tokens) = 0 OR size(rival.tokens) = 0",
    "same_brand": "own.brand = rival.brand AND own.brand != ''",
    "other_brand": "own.brand != rival.brand AND own.brand != '' AND rival.brand != ''",
    "same_size": "own.size = rival.size",
    "other_size": "own.size != rival.size",
    "price_gap": "tanh(abs(ln(own.price) - ln(rival.price)))",
}


def join_pair_attributes(
    pairs: DataFrame, bundled_listings: DataFrame, results_listings: DataFrame
) -> DataFrame:
    """Join the ``own`` and ``rival`` structs used by the features onto (stockcode, product_id) pairs.

    A pair is dropped if either product is missing from the listings.
    """
    attributes = F.struct(
        "brand",
        "tokens",
        F.coalesce(F.concat("amount", "measure"), "size").alias("size"),
        F.when(is_valid_price(F.col("price")), F.col("price")).alias("price"),
    )
    enriched_pairs = pairs
    for listings, join_key, side in (
        (bundled_listings, "stockcode", "own"),
        (results_listings, "product_id", "rival"),
    ):
        products = with_pack_size(build_match_attributes(listings, "price"), "size")
        products = products.select(
            F.col("product_key").alias(join_key), attributes.alias(side)
        )
        enriched_pairs = join_adaptively(enriched_pairs, products, [join_key])
    return enriched_pairs


def learn_product_match(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train a model that matches products without using barcodes, and score the holdout pairs.

    A pair that was labelled more than once takes its latest non-null label. The model is saved as
    ``match_model.json`` for scoring unlabelled pairs from :func:`join_pair_attributes`.
    """
    labels = (
        read_table(spark, data_dir, "match_labels")
        .where("is_match IS NOT NULL")
        .groupBy("stockcode", "product_id")
        .agg(F.max_by("is_match", "label_id").alias("is_match"))
    )
    bundled_listings, results_listings = (
        read_feed_listings(spark, data_dir, feed)
        for feed in (BUNDLED_FEED, RESULTS_FEED)
    )
    pairs = materialize(
        join_pair_attributes(labels, bundled_listings, results_listings)
    )
    is_holdout = F.col("stockcode") % HOLDOUT_MODULUS == 0
    scorer = LinearScorer.fit(pairs.where(~is_holdout), MATCH_FEATURES, "is_match")
    namespace = Namespace.for_job(spark, "models", target)
    scorer.save(spark, f"{namespace.location}/match_model.json")
    return pairs.where(is_holdout).select(
        "stockcode", "product_id", "is_match", scorer.score()
    )
