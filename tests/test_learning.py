"""Test that the models perform well on held-out data, avoid data leakage, and can be reloaded."""

import hashlib
import re
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col, expr, when

from placetag.model import LABELS_SCHEMA
from placetag.operators.bayes import NaiveBayes
from placetag.plans.analysis.users import infer_home_countries
from placetag.plans.learning import locations, namesakes, users
from placetag.plans.learning.reports import read_report
from placetag.plans.study import Study
from tests.helpers import (
    TINY_BUDGET,
    changed_settings,
    get_physical_plan,
    collect_row_counts,
    run_sql,
    spec_rows,
)


@pytest.fixture(scope="module")
def study(spark, medium_tables):
    return Study(spark, medium_tables)


def is_held_out(location):
    return hashlib.sha256(location.encode()).hexdigest()[0] in "0123"


def held_out_labels(study):
    labels = study.table("location_labels").dropna(subset=["user_location"]).collect()
    return [label for label in labels if is_held_out(label.user_location)]


def get_shuffle_columns(df):
    """Return the set of input column names for each shuffle in the physical plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df)
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_country_model_is_accurate_reloadable_and_ignores_held_out_labels(
    spark, study, tmp_path
):
    labels_df = study.table("location_labels")
    predictions = {
        row.user_location: row
        for row in locations.train_country_model(
            labels_df, study.messages, f"{tmp_path}/a"
        ).collect()
    }
    assert all(
        row.held_out == is_held_out(location) and 0 <= row.confidence <= 1
        for location, row in predictions.items()
    )

    eval_labels = [
        label
        for label in held_out_labels(study)
        if label.is_place and label.country is not None
    ]
    accuracy = mean(
        predictions[label.user_location].predicted_country == label.country
        for label in eval_labels
    )
    assert accuracy >= 0.65
    assert read_report(spark, f"{tmp_path}/a") == {
        "labels": len(eval_labels),
        "accuracy": pytest.approx(accuracy),
    }

    reloaded_predictions = locations.guess_countries(
        NaiveBayes.load(spark, f"{tmp_path}/a"), study.messages
    ).collect()
    assert all(
        row.predicted_country == predictions[row.user_location].predicted_country
        for row in reloaded_predictions
    )

    corrupted_df = labels_df.withColumn(
        "country", when(locations.is_held_out(), "Nowhere").otherwise(col("country"))
    )
    for row in locations.train_country_model(
        corrupted_df, study.messages, f"{tmp_path}/b"
    ).collect():
        assert tuple(row) == pytest.approx(tuple(predictions[row.user_location]))


def test_place_model_scores_places_above_non_places(spark, study, tmp_path):
    scores_df = locations.train_place_model(
        study.table("location_labels"), study.messages, str(tmp_path)
    )
    scores = dict(scores_df.select("user_location", "place_score").collect())
    labels = held_out_labels(study)
    positive_scores = [
        scores[label.user_location] for label in labels if label.is_place is True
    ]
    negative_scores = [
        scores[label.user_location] for label in labels if label.is_place is False
    ]
    roc_auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert roc_auc >= 0.75 and all(0 <= score <= 1 for score in scores.values())
    assert read_report(spark, str(tmp_path))["area_under_roc"] == pytest.approx(roc_auc)


@pytest.mark.parametrize(
    "labels, guess",
    [([], (None, None)), ([(1, "Texas", "rater", True, "USA")], ("USA", 1.0))],
)
def test_models_handle_empty_or_single_class_labels(frame, tmp_path, labels, guess):
    labels = frame(labels, LABELS_SCHEMA)
    messages_df = frame([("",), ("🙂",), ("Texas",), (None,)], "user_location string")
    predictions_df = locations.train_country_model(
        labels, messages_df, f"{tmp_path}/country"
    )
    assert collect_row_counts(
        predictions_df.select("predicted_country", "confidence")
    ) == {guess: 3}
    assert collect_row_counts(
        locations.train_place_model(labels, messages_df, f"{tmp_path}/place").select(
            "place_score"
        )
    ) == {(0.5,): 3}


def test_naive_bayes_handles_two_thousand_classes(spark):
    examples_df = spark.range(2000).selectExpr(
        "id", "'label ' || id AS label", "1 AS count"
    )
    features_df = examples_df.withColumn(
        "feature", expr("explode(array('own ' || id, 'shared ' || id % 50))")
    )
    predictions = (
        NaiveBayes.train(examples_df, features_df).predict(features_df, "id").collect()
    )
    assert {row.id: row.label for row in predictions} == {
        i: f"label {i}" for i in range(2000)
    }


def test_predict_shuffles_features_before_label_fan_out(spark):
    examples_df = spark.range(40).selectExpr(
        "id", "'label ' || id % 10 AS label", "1 AS count"
    )
    words = expr("explode(array('the', 'and', 'of', 'own ' || id % 10))")
    repartitioned_df = (
        examples_df.withColumn("feature", words).repartition(8).checkpoint()
    )
    model = NaiveBayes.train(examples_df, repartitioned_df)
    assert get_shuffle_columns(model.predict(repartitioned_df, "id")) == [
        {"id", "feature"}
    ]

    for settings in ({}, TINY_BUDGET):
        with changed_settings(spark, settings):
            predictions_df = model.predict(repartitioned_df, "id").select("id", "label")
            assert collect_row_counts(predictions_df) == {
                (i, f"label {i % 10}"): 1 for i in range(40)
            }


@pytest.mark.parametrize("prolific_from", [1, 3, 100])
def test_features_are_deduplicated_for_regular_and_high_volume_users(
    frame, prolific_from
):
    # Synthetic test messages.
    rows = [
        (1, "en", "Tea tea"),
        (1, "en", "Tea tea"),
        (1, "sw", "chai, tea"),
        (2, "en", "tea"),
        (2, None, "TEA"),
    ]
    messages_df = frame(
        [*rows, (3, None, None), *[(None, "en", "tea")] * 3],
        "user_id long, lang string, message string",
    )
    features_df = users.extract_user_features(messages_df, prolific_from)
    expected = {
        1: ["#language en", "#language sw", "tea", "chai"],
        2: ["#language en", "#language", "tea"],
        3: ["#language"],
    }
    assert collect_row_counts(features_df) == {
        (user_id, feature): 1
        for user_id, features in expected.items()
        for feature in features
    }
    assert {"user_id", "lang", "message"} in get_shuffle_columns(features_df)


def test_user_model_beats_majority_baseline_and_does_not_train_on_held_out_users(
    spark, study, tmp_path
):
    labels_df = infer_home_countries(study.tagged)
    predictions_df = users.train_user_model(study.messages, labels_df, f"{tmp_path}/a")
    eval_rows = [
        row
        for row in predictions_df.collect()
        if row.user_id % 4 == 0 and row.known_country
    ]
    accuracy = mean(row.predicted_country == row.known_country for row in eval_rows)
    assert (
        accuracy
        >= max(Counter(row.known_country for row in eval_rows).values())
        / len(eval_rows)
        + 0.1
    )
    assert read_report(spark, f"{tmp_path}/a") == {
        "users": len(eval_rows),
        "accuracy": pytest.approx(accuracy),
    }

    retrained_df = users.train_user_model(
        study.messages, labels_df.where("user_id % 4 <> 0"), f"{tmp_path}/b"
    )
    assert collect_row_counts(retrained_df.drop("known_country")) == collect_row_counts(
        predictions_df.drop("known_country")
    )


@pytest.mark.parametrize(
    "query, subjects",
    [
        (
            locations.learn_location_country,
            "SELECT user_location FROM messages UNION SELECT user_location FROM location_labels",
        ),
        (
            locations.learn_non_places,
            "SELECT user_location FROM messages UNION SELECT user_location FROM location_labels",
        ),
        (users.learn_user_country_from_text, "SELECT DISTINCT user_id FROM messages"),
    ],
)
def test_returns_one_prediction_per_location_or_user(
    spark, awkward_tables, query, subjects
):
    predictions = query(spark, awkward_tables).collect()
    assert sorted(row[0] for row in predictions) == sorted(
        row[0] for row in run_sql(awkward_tables, subjects)[1] if row[0] is not None
    )
    assert all(row[-1] is not None for row in predictions)


def test_disambiguation_model_beats_first_candidate_baseline(
    spark, large_tables, tmp_path
):
    study = Study(spark, large_tables)
    register_df = study.table("city_register")
    predictions = namesakes.train_disambiguation_model(
        study.messages, study.gazetteer, register_df, str(tmp_path)
    ).collect()
    report = read_report(spark, str(tmp_path))
    assert report["questions"] >= 100
    assert report["accuracy"] >= max(report["first_place_accuracy"] + 0.05, 0.7)

    # Self-reported home locations are an independent check, since the model never sees the survey.
    survey_places = set(
        run_sql(large_tables, "SELECT user_id, stated_place FROM user_survey")[1]
    )
    changed_rows = [row for row in predictions if row.chosen_place != row.first_place]
    model_matches = sum(
        (row.user_id, row.chosen_place) in survey_places for row in changed_rows
    )
    baseline_matches = sum(
        (row.user_id, row.first_place) in survey_places for row in changed_rows
    )
    assert model_matches > 2 * baseline_matches


def test_held_out_users_do_not_leak_into_language_fit_feature(frame, gazetteer, study):
    def compute_language_fits(ohio_user_id):
        rows = [
            (user_id, "qaa", location, None, None, None)
            for user_id, location in [(ohio_user_id, "Ohio"), (1, "Paris")]
        ]
        schema = "user_id long, lang string, user_location string, latitude real, longitude real, reply_to_user_id long"
        candidates_df = namesakes.build_candidate_features(
            frame(rows, schema), gazetteer, study.table("city_register")
        )
        return sorted(row.language_fit for row in candidates_df.collect())

    assert (
        compute_language_fits(ohio_user_id=5),
        compute_language_fits(ohio_user_id=4),
    ) == ([0, 1], [0, 0])


def test_disambiguation_selects_a_valid_candidate_for_each_name(spark, awkward_tables):
    ambiguous_entries = {
        (row["arity"], row["name"]): row
        for row in spec_rows(awkward_tables, "ambiguous_keys")
    }
    predictions = namesakes.learn_namesake_choice(spark, awkward_tables).collect()
    assert (
        len({(row.user_id, row.arity, row.name) for row in predictions})
        == len(predictions)
        > 0
    )
    for row in predictions:
        entry = ambiguous_entries[row.arity, row.name]
        assert row.chosen_place in entry["places"] and 0 < row.confidence <= 1
        assert (row.first_place, row.candidate_count) == (
            entry["first_place"],
            len(entry["places"]),
        )
