"""Text classifiers for location strings, trained on manual labels.

A quarter of the strings are held out by hash, so all labels for a string land in the same train/test split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    col,
    concat,
    explode,
    expr,
    floor,
    lit,
    regexp_extract_all,
    sha2,
    when,
)

from placetag.functions.text import character_ngrams, normalize_text
from placetag.model import LOCATION
from placetag.operators.bayes import NaiveBayes
from placetag.plans.learning.reports import write_report
from placetag.session import checkpoint, new_work_folder, spread
from placetag.sources.tables import read_table

_PLACE, _NOT_A_PLACE = "place", "not a place"

# Number of score buckets for ROC AUC. Label pairs are counted within each bucket, then across buckets.
_SCORE_BUCKETS = 10_000


def is_held_out() -> Column:
    return sha2(LOCATION, 256) < "4"


def extract_location_features(rows: DataFrame) -> DataFrame:
    """Explode each location into ``feature`` rows: normalised words, plus character 4-grams to tolerate typos."""
    normalized = spread(rows, LOCATION).withColumn(
        "_text", concat(lit(" "), normalize_text(LOCATION), lit(" "))
    )
    whole_words = regexp_extract_all("_text", lit("(?=( [^ ]+ )) "), 1)
    # Add an empty feature to every location so that those without words still get a prediction.
    features = array_append(array_union(whole_words, character_ngrams("_text", 4)), "")
    return normalized.withColumn("feature", explode(features)).drop("_text")


def _train_and_save_model(examples: DataFrame, model_folder: str) -> NaiveBayes:
    training = examples.where(~is_held_out()).groupBy(LOCATION, "label").count()
    model = NaiveBayes.train(training, extract_location_features(training))
    model.save(model_folder)
    return model


def _all_locations(labels: DataFrame, messages: DataFrame) -> DataFrame:
    return labels.select(LOCATION).union(messages.select(LOCATION))


def _distinct_features(rows: DataFrame) -> DataFrame:
    return extract_location_features(rows.select(LOCATION).dropna().distinct())


def _held_out_counts(examples: DataFrame, predictions: DataFrame) -> DataFrame:
    counts = examples.where(is_held_out()).groupBy(LOCATION, "label").count()
    return counts.join(predictions.where("held_out"), LOCATION)


def guess_countries(model: NaiveBayes, rows: DataFrame) -> DataFrame:
    """Return the predicted country and its confidence for each distinct location in ``rows``."""
    predictions = model.predict(_distinct_features(rows), LOCATION).withColumn(
        "held_out", is_held_out()
    )
    return predictions.selectExpr(
        LOCATION, "held_out", "label AS predicted_country", "probability AS confidence"
    )


def score_places(model: NaiveBayes, rows: DataFrame) -> DataFrame:
    """Score each distinct location in ``rows`` from 0 (not a place) to 1 (a real place)."""
    score = expr(
        f"if(count(label) = 2, max(if(label = '{_PLACE}', probability, 0)), 0.5D) AS place_score"
    )
    scores = (
        model.posteriors(_distinct_features(rows), LOCATION)
        .groupBy(LOCATION)
        .agg(score)
    )
    return scores.select(LOCATION, is_held_out().alias("held_out"), "place_score")


def train_country_model(
    labels: DataFrame, messages: DataFrame, model_folder: str
) -> DataFrame:
    """Train a country classifier, save it with its held-out accuracy, and return a prediction for every location."""
    examples = (
        labels.where("is_place")
        .select(LOCATION, col("country").alias("label"))
        .dropna()
    )
    predictions = checkpoint(
        guess_countries(
            _train_and_save_model(examples, model_folder),
            _all_locations(labels, messages),
        )
    )
    metrics = _held_out_counts(examples, predictions).selectExpr(
        "coalesce(sum(count), 0) AS labels",
        "sum(if(label = predicted_country, count, 0)) / sum(count) AS accuracy",
    )
    write_report(labels.sparkSession, model_folder, metrics.first().asDict())
    return predictions


def train_place_model(
    labels: DataFrame, messages: DataFrame, model_folder: str
) -> DataFrame:
    """Train a place/non-place classifier, save it with its held-out ROC AUC, and return every location's score.

    The AUC is the fraction of (place, non-place) pairs in which the place scores higher, with ties counting half.
    """
    labelled = labels.dropna(subset=[LOCATION, "is_place"])
    examples = labelled.select(
        LOCATION, when(col("is_place"), _PLACE).otherwise(_NOT_A_PLACE).alias("label")
    )
    scores = checkpoint(
        score_places(
            _train_and_save_model(examples, model_folder),
            _all_locations(labels, messages),
        )
    )

    class_counts = (
        _held_out_counts(examples, scores)
        .groupBy("place_score")
        .agg(
            expr(f"sum(if(label = '{_PLACE}', count, 0)) AS places"),
            expr(f"sum(if(label = '{_NOT_A_PLACE}', count, 0)) AS others"),
        )
    )
    bucket = floor(col("place_score") * _SCORE_BUCKETS)
    negatives_below = (
        F.sum("others").over(Window.partitionBy(bucket).orderBy("place_score"))
        - col("others") / 2
    )
    histogram = (
        class_counts.withColumn("won", col("places") * negatives_below)
        .groupBy(bucket)
        .sum("places", "others", "won")
    )
    positives = negatives = concordant_pairs = 0
    for _, bucket_positives, bucket_negatives, bucket_concordant_pairs in sorted(
        histogram.collect()
    ):
        concordant_pairs += bucket_positives * negatives + bucket_concordant_pairs
        positives = positives + bucket_positives
        negatives = negatives + bucket_negatives
    auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    write_report(
        labels.sparkSession,
        model_folder,
        {"labels": positives + negatives, "area_under_roc": auc},
    )
    return scores


def learn_location_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the country of every location, including those with no dictionary match."""
    labels = read_table(spark, sf_dir, "location_labels")
    messages = read_table(spark, sf_dir, "messages")
    return train_country_model(
        labels, messages, new_work_folder(spark, "country-model")
    )


def learn_non_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score how likely each location is to be a real place rather than a joke or a slogan."""
    labels = read_table(spark, sf_dir, "location_labels")
    messages = read_table(spark, sf_dir, "messages")
    return train_place_model(labels, messages, new_work_folder(spark, "place-model"))
