"""Logistic regression on categorical features, trained on aggregated counts and scored by joining its weights."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from snapledger.operators.frames import look_up
from snapledger.schema import COUNT, TEXT, table
from snapledger.sources.scratch import checkpoint_frame
from snapledger.sources.tables import local_table
from snapledger.sources.versions import publish_table, read_published

_INTERCEPT = "intercept"
_MAX_VOCAB_SIZE = 2**31 - 1
_EXAMPLES_SCHEMA = table(terms=ArrayType(TEXT), label=COUNT, count=COUNT)
_WEIGHTS_SCHEMA = table(term=TEXT, weight=DoubleType())


@dataclass(frozen=True)
class Classifier:
    """Binary classifier with a ``weight`` per ``term``: the intercept and each ``<feature>=<value>`` seen in training."""

    weights: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
        copies: Column | int = 1,
    ) -> Classifier:
        """Fit the model to a boolean label, using ``copies`` as each row's sample weight.

        Rows with identical features and label are aggregated into one weighted example, so the input is scanned
        once and the optimizer iterates over a small table.
        """
        grouped = df.groupBy(
            F.array(*_encode_feature_terms(features)).alias("terms"),
            label.cast("long").alias("label"),
        )
        counts_df = grouped.agg(F.sum(F.lit(copies)).alias("count"))
        # One dummy example per class keeps the fit well-defined when a class is missing or the input is empty.
        dummy_rows = (
            {"terms": [""], "label": class_label, "count": 1} for class_label in (0, 1)
        )
        dummy_df = local_table(df.sparkSession, dummy_rows, _EXAMPLES_SCHEMA)
        # Sort so that the floating-point sums, and therefore the model, are deterministic.
        train_df = checkpoint_frame(
            counts_df.unionByName(dummy_df).orderBy("terms", "label")
        )
        vectorizer = CountVectorizer(
            inputCol="terms", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
        ).fit(train_df)
        lr_model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(
            vectorizer.transform(train_df)
        )
        weights = zip(
            [_INTERCEPT, *vectorizer.vocabulary],
            [lr_model.intercept, *lr_model.coefficients.toArray()],
        )
        return cls(
            local_table(
                df.sparkSession,
                (dict(zip(_WEIGHTS_SCHEMA.names, entry)) for entry in weights),
                _WEIGHTS_SCHEMA,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Classifier:
        """Load the most recently saved model from ``model_dir``."""
        return cls(read_published(spark, model_dir))

    def save(self, model_dir: str) -> None:
        """Publish the weights as a table that can also be inspected with SQL."""
        publish_table(self.weights, model_dir)

    def predict(
        self,
        df: DataFrame,
        features: Mapping[str, Column],
        output_col: str,
        member: str,
    ) -> DataFrame:
        """Add the positive-class probability as ``output_col``. Unseen feature values have zero weight.

        ``member`` is a high-cardinality column used to salt the join on skewed terms.
        """
        # Derive the lookup column names from the output column to avoid collisions with input columns.
        term_col = f"{output_col}_term"
        weight_col = f"{output_col}_weight"
        weights_df = self.weights.select(
            F.xxhash64("term").alias(term_col), F.col("weight").alias(weight_col)
        )
        scored_df = df.withColumn(
            output_col,
            F.lit(self.weights.filter(F.col("term") == _INTERCEPT).first().weight),
        )
        for term in _encode_feature_terms(features):
            joined_df = look_up(
                scored_df.withColumn(term_col, F.xxhash64(term)),
                weights_df,
                [term_col],
                member,
                "left",
            )
            scored_df = joined_df.withColumn(
                output_col, F.col(output_col) + F.coalesce(weight_col, F.lit(0.0))
            ).drop(term_col, weight_col)
        return scored_df.withColumn(output_col, 1 / (1 + F.exp(-F.col(output_col))))


def _encode_feature_terms(features: Mapping[str, Column]) -> list[Column]:
    """Encode features as ``<feature>=<value>``. Null encodes as the bare feature name, forming its own category."""
    return [
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in features.items()
    ]
