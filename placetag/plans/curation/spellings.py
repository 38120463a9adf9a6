"""Spelling suggestions and clustering for misspelled locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length, monotonically_increasing_id

from placetag.model import COARSEST_FIRST
from placetag.operators.delimited import DelimitedResolver
from placetag.operators.gazetteer import rank_dictionaries
from placetag.operators.graph import connected_components
from placetag.operators.lookup import LookupTable
from placetag.operators.spelling import find_similar_names, find_one_edit_edges
from placetag.plans.study import Study
from placetag.session import checkpoint

# Shorter terms produce too many false positives at an edit distance of one or two.
MIN_TERM_LENGTH = 5


def suggest_spellings(
    spark: SparkSession, sf_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest country, state or city name by edit distance for the last part of each unmatched location."""
    study = Study(spark, sf_dir)
    dictionaries = checkpoint(study.prepared)
    resolver = DelimitedResolver(dictionaries)
    unmatched = resolver.rules.with_keys(
        resolver.match(study.locations.dropna()).where("hit IS NULL"), {1: "term"}
    )
    terms = checkpoint(
        unmatched.groupBy("term").agg(F.sum("row_count").alias("row_count"))
    )
    names = rank_dictionaries(dictionaries, COARSEST_FIRST).where("arity = 1").dropna()

    pairs = find_similar_names(
        terms.where(length("term") >= MIN_TERM_LENGTH), names, max_distance
    )
    suggestion_expr = (
        "struct(name AS suggested_key, dictionary, mapped_data AS place, distance)"
    )
    best_matches = pairs.groupBy("term", "row_count").agg(
        expr(f"min_by({suggestion_expr}, struct(distance, rank, name)) AS best")
    )
    return best_matches.select("term", "best.*", "row_count")


def cluster_terms(terms: DataFrame) -> DataFrame:
    """Cluster distinct ``term, row_count`` rows connected by single edits, labelled by their most frequent term."""
    nodes = checkpoint(terms.withColumn("node", monotonically_increasing_id()))
    components = connected_components(
        find_one_edit_edges(nodes.where(length("term") >= MIN_TERM_LENGTH))
    )
    roots = components.selectExpr("component AS node", "component").distinct()
    members = checkpoint(nodes.join(components.unionByName(roots), "node", "left"))

    connected_nodes = members.where("component IS NOT NULL")
    clusters = connected_nodes.groupBy("component").agg(
        expr("min_by(term, struct(-row_count, term)) AS head_term"),
        count("*").alias("cluster_size"),
    )
    singletons = members.where("component IS NULL").selectExpr(
        "*", "term AS head_term", "1L AS cluster_size"
    )
    clustered = (
        LookupTable.of(clusters, "component")
        .join(connected_nodes, "inner")
        .unionByName(singletons)
    )
    return clustered.select("term", "row_count", "head_term", "cluster_size")


def cluster_unresolved_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster unresolved locations with their spelling variants, so that editors review each cluster once."""
    study = Study(spark, sf_dir)
    unresolved = study.delimited.unresolved_terms(study.locations)
    return cluster_terms(
        unresolved.groupBy("term").agg(F.sum("row_count").alias("row_count"))
    )
