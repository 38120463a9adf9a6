"""A naive Bayes classifier over rows of ``item, feature``.

Training takes one aggregation; scoring takes one join and one aggregation. The model is a table of observed
feature-label pairs, so it needs no limit on vocabulary size or label count. An item's features are never collected
into one row, which matters when the item is an account with millions of messages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    expr,
    lit,
    log,
    log1p,
    rint,
    row_number,
    zeroifnull,
)

from placetag.operators.lookup import LookupTable
from placetag.session import checkpoint, checkpoint_and_measure, get_shuffle_parallelism

_LABELS_SCHEMA = "label string, log_prior double, log_unseen double"
_WEIGHTS_SCHEMA = "feature string, label string, weight double, is_first boolean"

# Weights are quantized to multiples of this step, so their sums are exact and independent of row order.
_WEIGHT_STEP = 2.0**-20


@dataclass(frozen=True)
class NaiveBayes:
    """A feature's log-likelihood given a label is that label's ``log_unseen`` plus the pair's ``weight``, if any.

    ``is_first`` flags exactly one row per feature.
    """

    labels: DataFrame
    weights: DataFrame

    @classmethod
    def train(
        cls, examples: DataFrame, features: DataFrame, smoothing: float = 0.1
    ) -> NaiveBayes:
        """Train on ``label, count`` rows of grouped identical examples, and the same rows exploded by ``feature``."""
        pairs = features.groupBy("feature", "label").agg(F.sum("count").alias("count"))
        is_first = (
            row_number().over(Window.partitionBy("feature").orderBy("label")) == 1
        )
        pairs, metrics = checkpoint_and_measure(
            pairs.withColumn("is_first", is_first), vocabulary=count_if("is_first")
        )

        example_counts = examples.selectExpr("label", "count AS size", "0 AS mass")
        label_counts = example_counts.union(
            pairs.selectExpr("label", "0 AS size", "count AS mass")
        )
        labels = label_counts.groupBy("label").agg(
            log(F.sum("size")).alias("log_prior"),
            (-log(F.sum("mass") / smoothing + max(metrics["vocabulary"], 1))).alias(
                "log_unseen"
            ),
        )
        weight = rint(log1p(col("count") / smoothing) / _WEIGHT_STEP) * _WEIGHT_STEP
        return cls(
            checkpoint(labels),
            pairs.select("feature", "label", weight.alias("weight"), "is_first"),
        )

    def posteriors(self, features: DataFrame, item_col: str) -> DataFrame:
        """Return ``item_col, label, probability`` for the labels observed with any of the item's features.

        An unknown or null feature adds no evidence but makes the most frequent label a candidate; if the model has no
        labels, both values are null. Features are correlated, so the raw posterior would be overconfident; log
        scores are divided by the square root of the known feature count, which preserves the label ranking.
        """
        labels = LookupTable.of(
            self.labels,
            "label",
            commonest=expr("min_by(label, struct(-log_prior, label))"),
        )
        label = coalesce("label", lit(labels.measures["commonest"])).alias("label")
        # The join fans out each feature to one row per label. Repartition by item first: if an item's features
        # were spread across partitions, those rows could not be aggregated before a shuffle.
        repartitioned = features.select(item_col, "feature").repartition(
            get_shuffle_parallelism(features.sparkSession), item_col
        )
        feature_counts = features.groupBy("feature").count()
        evidence = (
            LookupTable.of(self.weights, "feature")
            .join(repartitioned, usage=feature_counts)
            .groupBy(item_col, label)
        )
        summed = evidence.agg(
            zeroifnull(F.sum("weight")).alias("weight"),
            count_if("is_first").alias("firsts"),
        )

        item_window = Window.partitionBy(item_col)
        score = expr(
            "(log_prior + known * log_unseen + weight) / sqrt(greatest(known, 1))"
        )
        scored = labels.join(summed).withColumn(
            "known", F.sum("firsts").over(item_window)
        )
        odds = scored.withColumn("odds", exp(score - F.max(score).over(item_window)))
        return odds.select(
            item_col,
            "label",
            (col("odds") / F.sum("odds").over(item_window)).alias("probability"),
        )

    def predict(self, features: DataFrame, item_col: str) -> DataFrame:
        """Return each item's most probable label from `posteriors`. Ties go to the label that sorts first."""
        return (
            self.posteriors(features, item_col)
            .groupBy(item_col)
            .agg(
                expr("min_by(label, struct(-probability, label)) AS label"),
                F.max("probability").alias("probability"),
            )
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.labels.write.parquet(f"{path}/labels")
        self.weights.write.parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayes:
        """Load a model written by `save`."""
        labels = spark.read.schema(_LABELS_SCHEMA).parquet(f"{path}/labels")
        return cls(
            labels, spark.read.schema(_WEIGHTS_SCHEMA).parquet(f"{path}/weights")
        )
