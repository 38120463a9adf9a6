"""Predict a user's country from their messages, training on users whose profile location resolves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
)

from placetag.functions.text import lowercase_words
from placetag.operators.bayes import NaiveBayes
from placetag.operators.lookup import LookupTable
from placetag.plans.analysis.users import infer_home_countries
from placetag.plans.learning.reports import write_report
from placetag.plans.study import Study
from placetag.session import (
    checkpoint_and_measure,
    new_work_folder,
    checkpoint_to_parquet,
    get_shuffle_parallelism,
)


def is_held_out_user() -> Column:
    """Return a predicate that selects the quarter of users held out for testing."""
    return col("user_id") % 4 == 0


def _distinct_features(messages: DataFrame) -> DataFrame:
    language = array(concat_ws(" ", lit("#language"), "lang"))
    features = explode(concat(language, coalesce(lowercase_words("message"), array())))
    return messages.select("user_id", features.alias("feature")).distinct()


def extract_user_features(
    messages: DataFrame, hot_key_threshold: int = 10_000
) -> DataFrame:
    """Return the words and languages used by each ``user_id``, deduplicated so that message volume adds no weight.

    Whole messages are cheaper to shuffle than one row per word, so they are repartitioned by user before tokenising.
    Users with at least ``hot_key_threshold`` messages would cause skew, so their words are spread across all tasks.
    """
    texts = messages.where("user_id IS NOT NULL").select("user_id", "lang", "message")
    hot_users = LookupTable.of(
        texts.groupBy("user_id").count().where(col("count") >= hot_key_threshold),
        "user_id",
    )
    partitioned = hot_users.join(texts, "anti").repartition(
        get_shuffle_parallelism(messages.sparkSession), "user_id"
    )
    # Sorting by user improves compression in files and shuffles.
    regular_features = _distinct_features(partitioned.sortWithinPartitions("user_id"))
    return regular_features.union(_distinct_features(hot_users.join(texts, "semi")))


def predict_user_countries(model: NaiveBayes, features: DataFrame) -> DataFrame:
    """Return the ``predicted_country`` for each user in the output of `extract_user_features`."""
    return model.predict(features, "user_id").select(
        "user_id", col("label").alias("predicted_country")
    )


def train_user_model(
    messages: DataFrame, user_countries: DataFrame, model_folder: str
) -> DataFrame:
    """Train on ``user_id, country`` rows, save the model and its held-out accuracy, and return per-user predictions."""
    features = checkpoint_to_parquet(extract_user_features(messages))
    labels = LookupTable.of(
        user_countries.select(
            "user_id", col("country").alias("label"), lit(1).alias("count")
        ),
        "user_id",
    )
    held_out = is_held_out_user()
    model = NaiveBayes.train(
        labels.table.where(~held_out), labels.join(features.where(~held_out), "inner")
    )
    model.save(model_folder)

    predictions = labels.join(
        predict_user_countries(model, features), hot_keys=False
    ).select(
        "user_id",
        held_out.alias("held_out"),
        col("label").alias("known_country"),
        "predicted_country",
    )
    is_correct = "if(held_out, cast(known_country = predicted_country AS int), NULL)"
    predictions, metrics = checkpoint_and_measure(
        predictions,
        users=expr(f"count({is_correct})"),
        accuracy=expr(f"avg({is_correct})"),
    )
    write_report(messages.sparkSession, model_folder, metrics)
    return predictions


def learn_user_country_from_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every user's country from the words and languages of their messages."""
    study = Study(spark, sf_dir)
    return train_user_model(
        study.messages,
        infer_home_countries(study.tagged),
        new_work_folder(spark, "user-model"),
    )
