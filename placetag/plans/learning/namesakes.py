"""Disambiguate place names by learning which candidate place each user means.

The dictionaries resolve "Paris" to the first matching entry. Improving on that needs no manual labels: a user
who writes "Paris, Texas" provides a label for "Paris". With the qualifier removed, these examples train a
logistic regression that scores each candidate place from the user's languages, geotags and contacts.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    log1p,
    min_by,
    sqrt,
    struct,
    when,
)

from placetag.functions.geo import (
    EARTH_RADIUS_KM,
    has_valid_point,
    squared_chord_sql,
    unit_vector,
)
from placetag.functions.places import place_field, place_of_levels
from placetag.model import COARSEST_FIRST, LEVELS, LOCATION
from placetag.operators.delimited import DelimitedResolver, DelimitedRules
from placetag.operators.gazetteer import normalize_keys_for_resolver, rank_dictionaries
from placetag.operators.graph import symmetrize_edges
from placetag.operators.lookup import LookupTable
from placetag.plans.analysis.users import build_reply_edges
from placetag.plans.gazetteer.audit import rank_raw_entries
from placetag.plans.learning.reports import write_report
from placetag.plans.learning.users import is_held_out_user
from placetag.plans.study import Study
from placetag.session import checkpoint, checkpoint_and_measure, new_work_folder

FEATURES = (
    "language_fit",
    "contact_share",
    "geotag_closeness",
    "log_population",
    "comes_first",
)

# Exponential decay scale: the distance at which geotag closeness falls to 1/e, about a third.
_GEOTAG_RANGE_KM = 500

_NAME_KEY = ("arity", "name")
_QUERY_COLUMNS = ("user_id", *_NAME_KEY, "answer", "candidate_count", "first_place")


def _mean_direction(point: Column) -> Column:
    """Aggregate unit vectors into their normalised mean, or null if it is undefined."""
    x, y, z = (F.sum(point[axis]) for axis in "xyz")
    norm = sqrt(x * x + y * y + z * z)
    return when(
        norm > 0,
        struct((x / norm).alias("x"), (y / norm).alias("y"), (z / norm).alias("z")),
    )


def _build_ambiguous_name_lookup(
    gazetteer: DataFrame, register: DataFrame
) -> LookupTable:
    """Map each ambiguous name to its candidate places, with position and population from the register if known."""
    places = rank_raw_entries(gazetteer).groupBy(
        *_NAME_KEY, col("mapped_data").alias("place")
    )
    name_window = Window.partitionBy(*_NAME_KEY)
    ranked = places.agg(expr("min(struct(rank, ord)) AS priority")).withColumns(
        {
            "candidate_count": count("*").over(name_window),
            "first_place": min_by("place", "priority").over(name_window),
        }
    )
    place_points = register.select(
        explode(array_distinct(array(*map(place_of_levels, LEVELS)))).alias("place"),
        when(has_valid_point(), unit_vector("latitude", "longitude")).alias("point"),
        "population",
    )
    place_stats = place_points.groupBy("place").agg(
        _mean_direction(col("point")).alias("site"), F.sum("population").alias("size")
    )
    candidates = (
        ranked.where("candidate_count > 1")
        .drop("priority")
        .join(place_stats, "place", "left")
    )
    return LookupTable.of(
        candidates.withColumn("country", place_field("place", "user_country")),
        *_NAME_KEY,
    )


def _count_profile_matches(messages: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return the names matched by each user's profile, with the resolved ``place`` and the message ``count``."""
    resolver = DelimitedResolver(
        normalize_keys_for_resolver(gazetteer.dropna()), DelimitedRules(null_text=None)
    )
    matches = resolver.match(messages.groupBy("user_id", LOCATION).count()).selectExpr(
        "user_id", "count", "hit.dictionary", "hit.matched_key AS name", "hit.place"
    )
    return checkpoint(
        rank_dictionaries(matches, COARSEST_FIRST).select(
            "user_id", *_NAME_KEY, "place", "count"
        )
    )


def _build_disambiguation_queries(
    matches: DataFrame, unambiguous: DataFrame, ambiguous_names: LookupTable
) -> DataFrame:
    """Build (user, ambiguous name) queries. ``answer`` is the place if the user named it unambiguously, else null."""
    unlabelled = ambiguous_names.join(matches, "semi").select(
        "user_id", *_NAME_KEY, lit(None).cast("string").alias("answer")
    )
    unqualified_names = ambiguous_names.reshaped(
        ambiguous_names.table.where("arity = 1").select("place", *_NAME_KEY), "place"
    )
    labelled = unqualified_names.join(
        unambiguous.select("user_id", "place"), "inner"
    ).withColumnRenamed("place", "answer")
    return unlabelled.unionByName(labelled).distinct()


def _compute_country_features(
    messages: DataFrame, unambiguous: DataFrame, queries: LookupTable
) -> DataFrame:
    """Compute, per queried user and country, how well their languages fit it and their share of contacts there."""
    homes = unambiguous.groupBy("user_id").agg(
        expr("min_by(place, struct(-count, place)) AS place")
    )
    countries = LookupTable.of(
        homes.select("user_id", place_field("place", "user_country").alias("country")),
        "user_id",
    )

    def share_within(*partition_columns: str) -> Column:
        return col("count") / F.sum("count").over(
            Window.partitionBy(*partition_columns)
        )

    user_languages = messages.dropna(subset=["lang"]).groupBy("user_id", "lang").count()
    user_languages = checkpoint(
        user_languages.select("user_id", "lang", share_within("user_id").alias("use"))
    )
    # Exclude held-out users from the per-language country distribution to avoid label leakage.
    training = countries.join(
        user_languages.where(~is_held_out_user()), "inner", hot_keys=False
    )
    speaker_counts = training.groupBy("lang", "country").agg(
        F.sum("use").alias("count")
    )
    country_shares = LookupTable.of(
        speaker_counts.select("lang", "country", share_within("lang").alias("origin")),
        "lang",
    )
    language_features = country_shares.join(
        queries.join(user_languages, "semi", hot_keys=False), "inner"
    ).selectExpr("user_id", "country", "use * origin AS language_fit")

    contacts = queries.join(
        symmetrize_edges(build_reply_edges(messages)), "semi", on=["node"]
    ).distinct()
    contact_counts = (
        countries.join(contacts, "inner", on=["neighbour"])
        .groupBy("node", "country")
        .count()
    )
    contact_features = contact_counts.select(
        col("node").alias("user_id"),
        "country",
        share_within("node").alias("contact_share"),
    )

    grouped = language_features.unionByName(
        contact_features, allowMissingColumns=True
    ).groupBy("user_id", "country")
    return grouped.agg(
        F.sum("language_fit").alias("language_fit"),
        F.sum("contact_share").alias("contact_share"),
    )


def build_candidate_features(
    messages: DataFrame, gazetteer: DataFrame, register: DataFrame
) -> DataFrame:
    """Return one row per query and candidate ``place``, with the `FEATURES` columns."""
    messages = messages.where("user_id IS NOT NULL")
    ambiguous_names = _build_ambiguous_name_lookup(gazetteer, register)
    matches = _count_profile_matches(messages, gazetteer)
    unambiguous = ambiguous_names.join(matches, "anti")
    queries = LookupTable.of(
        _build_disambiguation_queries(matches, unambiguous, ambiguous_names), "user_id"
    )

    points = messages.where(has_valid_point()).select(
        "user_id", unit_vector("latitude", "longitude").alias("point")
    )
    user_centroids = points.groupBy("user_id").agg(
        _mean_direction(col("point")).alias("point")
    )
    candidates = (
        ambiguous_names.join(
            queries.table.join(user_centroids, "user_id", "left"), "inner"
        )
        .join(
            _compute_country_features(messages, unambiguous, queries),
            ["user_id", "country"],
            "left",
        )
        .withColumn(
            "km", sqrt(expr(squared_chord_sql("point", "site"))) * EARTH_RADIUS_KM
        )
    )
    features = candidates.withColumns(
        {
            "geotag_closeness": exp(-col("km") / _GEOTAG_RANGE_KM),
            "log_population": log1p("size"),
            "comes_first": (col("place") == col("first_place")).cast("double"),
        }
    )
    return features.select(*_QUERY_COLUMNS, "place", *FEATURES).fillna(0.0)


def fit_weights(examples: DataFrame) -> dict[str, float]:
    """Fit a logistic regression on candidates with a known ``answer`` and return each feature's weight."""
    training = examples.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        expr("cast(place = answer AS double) AS label"),
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
    return dict(zip(FEATURES, map(float, model.coefficients.toArray())))


def select_best_candidates(
    candidates: DataFrame, weights: dict[str, float]
) -> DataFrame:
    """Select the highest-scoring candidate per query, with its softmax probability as ``confidence``."""
    odds = exp(sum(col(feature) * weight for feature, weight in weights.items()))
    by_query = candidates.withColumn("odds", odds).groupBy(*_QUERY_COLUMNS)
    return by_query.agg(
        expr("min_by(place, struct(-odds, -comes_first, place)) AS chosen_place"),
        expr("max(odds) / sum(odds) AS confidence"),
    )


def train_disambiguation_model(
    messages: DataFrame, gazetteer: DataFrame, register: DataFrame, model_folder: str
) -> DataFrame:
    """Train the model and predict a place for every ambiguous name in each user's profile.

    The report contains the weights and the held-out accuracy of both the model and a first-candidate baseline.
    Falls back to that baseline when there are no training examples.
    """
    is_training = col("answer").isNotNull() & ~is_held_out_user()
    candidates, counts = checkpoint_and_measure(
        build_candidate_features(messages, gazetteer, register),
        examples=count_if(is_training),
    )
    weights = (
        fit_weights(candidates.where(is_training))
        if counts["examples"]
        else {"comes_first": 1.0}
    )

    def is_correct(prediction_column: str) -> Column:
        return when(
            is_held_out_user(), (col(prediction_column) == col("answer")).cast("int")
        )

    predictions, metrics = checkpoint_and_measure(
        select_best_candidates(candidates, weights),
        questions=count(is_correct("chosen_place")),
        accuracy=avg(is_correct("chosen_place")),
        first_place_accuracy=avg(is_correct("first_place")),
    )
    write_report(messages.sparkSession, model_folder, {**metrics, "weights": weights})
    return predictions.where("answer IS NULL").drop("answer")


def learn_namesake_choice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the most likely place for each user with an ambiguous location."""
    study = Study(spark, sf_dir)
    folder = new_work_folder(spark, "namesake-model")
    return train_disambiguation_model(
        study.messages, study.gazetteer, study.table("city_register"), folder
    )
