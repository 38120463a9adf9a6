"""Profile location tagging variants that use alternative rules, alternative dictionaries or both resolvers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, substr, when

from placetag.model import (
    ALIAS_LOOKUPS,
    FINEST_FIRST,
    MESSAGE_KEY_COLUMNS,
    PLACE,
    PLACE_COLUMNS,
)
from placetag.operators.delimited import (
    DelimitedResolver,
    DelimitedRules,
    attach_place_variants,
    tag_in_every_scope,
)
from placetag.operators.gazetteer import (
    normalize_keys_for_resolver,
    filter_by_countries,
)
from placetag.operators.resolver import Resolver, filter_resolved, split_place
from placetag.operators.spans import SpanResolver
from placetag.plans.study import Study
from placetag.session import checkpoint, new_work_folder

WORLD_SCOPE = "world"
LIST_SCOPE_PREFIX = "list_"


def _tag_with_rules(study: Study, rules: DelimitedRules) -> DataFrame:
    return DelimitedResolver(study.prepared, rules).tag(
        study.messages.select(*MESSAGE_KEY_COLUMNS)
    )


def tag_keep_commas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run delimited tagging with all commas kept, so "Texas , USA" has two parts. Null locations never resolve."""
    return _tag_with_rules(
        Study(spark, sf_dir), DelimitedRules(keep_commas=True, null_text=None)
    )


def tag_folded_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run delimited tagging, ignoring accents, punctuation, emoji and extra commas."""
    return _tag_with_rules(
        Study(spark, sf_dir), DelimitedRules(fold=True, null_text=None)
    )


def tag_finest_first(
    spark: SparkSession, sf_dir: str, order: Sequence[str] = FINEST_FIRST
) -> DataFrame:
    """Run delimited tagging in the given dictionary order; ``differs`` flags places that differ from the default."""
    study = Study(spark, sf_dir)
    dictionaries_df = checkpoint(study.prepared)
    variants = {
        PLACE: DelimitedRules(order=order).entries(dictionaries_df),
        "usual_place": DelimitedRules().entries(dictionaries_df),
    }
    df = split_place(
        filter_resolved(
            attach_place_variants(study.messages.select(*MESSAGE_KEY_COLUMNS), variants)
        )
    )
    return df.withColumn(
        "differs", ~F.col(PLACE).eqNullSafe(F.col("usual_place"))
    ).drop("usual_place")


def tag_alias_cities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run word-span tagging, resolving each alias to its city's full place instead of just the city name."""
    study = Study(spark, sf_dir)
    resolver = SpanResolver(
        study.filtered, study.table("city_aliases"), alias_cities=True
    )
    tagged_df = resolver.match(study.messages).withColumn(PLACE, F.col("hit.place"))
    via_alias = F.col("hit.dictionary").isin(*ALIAS_LOOKUPS).alias("via_alias")
    return split_place(filter_resolved(tagged_df)).select(
        *MESSAGE_KEY_COLUMNS, *PLACE_COLUMNS, via_alias
    )


def resolve_with_fallback(
    df: DataFrame, resolvers: Mapping[str, Resolver]
) -> DataFrame:
    """Add the place from the first resolver that matches each row, and record that resolver's name in ``method``."""
    place_cols = {method: f"_{method}_place" for method in resolvers}
    for method, resolver in resolvers.items():
        df = resolver.attach_place(df, place_cols[method])
    method = coalesce(
        *(when(F.col(col).isNotNull(), name) for name, col in place_cols.items()),
        lit("none"),
    )
    tagged_df = df.withColumns(
        {"method": method, PLACE: coalesce(*place_cols.values())}
    )
    return split_place(tagged_df.drop(*place_cols.values()))


def tag_with_fallback(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag all messages with the delimited resolver, falling back to the span resolver. Unresolved rows are kept."""
    study = Study(spark, sf_dir)
    return resolve_with_fallback(
        study.messages.select(*MESSAGE_KEY_COLUMNS),
        {"delimited": study.delimited, "spans": study.spans},
    )


def build_scoped_dictionaries(
    gazetteer_df: DataFrame, country_lists_df: DataFrame, world: bool
) -> DataFrame:
    """Build normalized dictionaries for each country list, and optionally the world, identified by ``scope``."""
    filtered_df = filter_by_countries(gazetteer_df, country_lists_df)
    scoped_df = filtered_df.withColumn(
        "scope", concat(lit(LIST_SCOPE_PREFIX), "list_name")
    ).drop("list_name")
    if world:
        scoped_df = scoped_df.unionByName(
            gazetteer_df.withColumn("scope", lit(WORLD_SCOPE))
        )
    return normalize_keys_for_resolver(scoped_df)


def run_all_lists_job(
    messages_df: DataFrame,
    gazetteer_df: DataFrame,
    country_lists_df: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Tag the messages in a single scan and write them to a new folder, partitioned by ``scope``.

    The partitions are ``scope=list_<name>`` for each country list and ``scope=world``. Returns the written rows
    with their ``list_name``, which is null for the world scope.
    """
    tagged_df = tag_in_every_scope(
        messages_df,
        build_scoped_dictionaries(gazetteer_df, country_lists_df, world=True),
    )
    tagged_df.write.partitionBy("scope").parquet(output_folder)
    output_df = messages_df.sparkSession.read.schema(tagged_df.schema).parquet(
        output_folder
    )
    list_name = when(
        F.col("scope") != WORLD_SCOPE, substr("scope", lit(len(LIST_SCOPE_PREFIX) + 1))
    )
    return output_df.select(list_name.alias("list_name"), "*").drop("scope")


def tag_all_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag messages for each country list and for the whole world, writing one output partition per scope."""
    study = Study(spark, sf_dir)
    messages_df = study.messages.select(*MESSAGE_KEY_COLUMNS)
    folder = new_work_folder(spark, "all-lists")
    return run_all_lists_job(
        messages_df, study.gazetteer, study.table("country_lists"), folder
    )
