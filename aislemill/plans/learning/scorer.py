"""Logistic regression over named SQL features, trained with MLlib and scored as a column expression."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislemill.storage import Location


@dataclass(frozen=True)
class LinearScorer:
    """A logistic model holding each feature's SQL expression and weight. Null features count as 0."""

    features: dict[str, str]
    weights: dict[str, float]
    intercept: float

    @classmethod
    def fit(
        cls, df: DataFrame, features: Mapping[str, str], label_col: str
    ) -> LinearScorer:
        """Fit the model to the boolean ``label_col``. If ``df`` is empty, every score will be 0.5."""
        if df.isEmpty():
            return cls({}, {}, 0.0)
        feature_vector = array_to_vector(
            F.array(*map(_feature_column, features.values()))
        )
        train_df = df.select(
            feature_vector.alias("features"),
            F.col(label_col).cast("double").alias("label"),
        )
        model = LogisticRegression(family="binomial", regParam=0.005, tol=1e-3).fit(
            train_df
        )
        weights = dict(zip(features, model.coefficients.toArray().tolist()))
        return cls(dict(features), weights, model.intercept)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearScorer:
        return cls(**json.loads(Location(spark, path).read_text()))

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_text(json.dumps(asdict(self), indent=2))

    def score(self) -> Column:
        """Return the predicted probability of the positive class, from 0 to 1."""
        terms = [
            _feature_column(self.features[name]) * weight
            for name, weight in self.weights.items()
        ]
        return (1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))).alias("score")


def _feature_column(feature: str) -> Column:
    return F.expr(f"zeroifnull(cast({feature} AS DOUBLE))")
