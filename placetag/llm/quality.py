"""Quality filtering with adaptive thresholds per language and source, using only built-in DataFrame functions.

Text features are counted in a single pass. Their ratios go into KLL quantile sketches per language and source,
which can be stored and merged with the sketches of other batches. Each group's quartiles determine its outlier
bounds (Tukey fences), which are joined back to the documents. Unlike a fixed percentile cutoff, these bounds
remove nothing from a group that has no outliers.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from placetag.llm.documents import (
    WORD,
    attach,
    document_key,
    bind_once,
    read_documents,
    text_or_empty,
    words,
)
from placetag.operators.lookup import LookupTable
from placetag.session import checkpoint_to_parquet

GROUP_COLUMNS = ("lang", "source")
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts that is flagged when unusually high or, if ``two_sided``, unusually low.

    ``least_spread`` is a floor on the interquartile range, which can be zero when most documents score zero.
    """

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        return try_divide(self.count, self.per)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the base rules, which apply to all documents, and the per-group outlier bounds.

    Each bound is ``reach`` interquartile ranges beyond its quartile. A group with fewer than ``min_documents``
    passing the base rules falls back to the bounds of its language. If the language also has too few, it falls back
    to the global bounds, which have no minimum document count.
    A sketch is exact up to ``sketch_size`` documents; above that, its rank error is about ``1 / sketch_size``.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    reach: float = 3.0
    min_documents: int = 50
    sketch_size: int = 2048
    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars", "n_words", 0.6, two_sided=True),
        QualitySignal("symbols", "n_symbols", "n_words", 0.03),
        QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
        QualitySignal("stutter", "n_stutter_words", "n_words", 0.08),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in a text. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == get(sorted_entries, i - 1).window) | (
                entry.window == get(sorted_entries, i + 1).window
            )

        return sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(lit(REPEAT_WINDOW), start - get(starts, i - 1)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    entries = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    n_repeat_words = bind_once(
        bind_once(sort_array(entries), find_duplicate_starts), count_covered_words
    )
    return when(
        size(array_distinct(windows)) < size(windows), n_repeat_words
    ).otherwise(0)


def _word_counts(found: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(found[start + offset] for offset in range(REPEAT_WINDOW))
        )

    ngrams = transform(sequence(lit(0), size(found) - REPEAT_WINDOW), build_ngram)
    return struct(
        size(found).alias("n_words"),
        length(concat_ws("", found)).alias("word_chars"),
        when(
            size(found) > REPEAT_WINDOW,
            bind_once(ngrams, _count_words_in_repeated_ngrams),
        )
        .otherwise(0)
        .alias("n_repeat_words"),
        size(F.filter(found, lambda word, i: word == get(found, i - 1))).alias(
            "n_stutter_words"
        ),
    )


def _line_counts(lines: Column) -> Column:
    n_duplicates = size(lines) - size(array_distinct(lines))
    return struct(size(lines).alias("n_lines"), n_duplicates.alias("n_dup_lines"))


def compute_quality_metrics(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``document`` key, group columns, counts and ``base_failed`` flag, without a shuffle.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line, ``n_repeat_words`` the words in
    5-grams that occur more than once, and ``n_stutter_words`` the words that equal the previous word.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = documents.select(
        document_key(*GROUP_COLUMNS).alias("document"),
        regexp_count(text, lit(SYMBOL)).alias("n_symbols"),
        bind_once(words(text), _word_counts).alias("of_words"),
        bind_once(lines, _line_counts).alias("of_lines"),
    ).select("document", "n_symbols", "of_words.*", "of_lines.*")
    count_cols = (col(name).cast("long") for name in metrics.columns[1:])
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return metrics.select(
        "document", *(f"document.{name}" for name in GROUP_COLUMNS), *count_cols
    ).withColumn("base_failed", (col("n_words") < rules.min_words) | is_repetitive)


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate rows passing the base rules into ``n_documents`` and a sketch per signal, by language and source."""
    sketches = (
        kll_sketch_agg_double(signal.value(), rules.sketch_size).alias(signal.name)
        for signal in rules.signals
    )
    valid_metrics = metrics.where("NOT base_failed AND n_words > 0")
    return valid_metrics.groupBy(*GROUP_COLUMNS).agg(
        F.count("*").alias("n_documents"), *sketches
    )


def merge_sketches(
    sketches: DataFrame, *group_cols: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Merge sketches by ``group_cols``, for example across batches, without reading any text."""
    merged = (
        kll_merge_agg_double(signal.name, rules.sketch_size).alias(signal.name)
        for signal in rules.signals
    )
    return sketches.groupBy(*group_cols).agg(
        F.sum("n_documents").alias("n_documents"), *merged
    )


def compute_outlier_bounds(
    sketches: DataFrame, *group_cols: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``fences``, a ``low`` and a ``high`` bound per signal, for each group with enough documents."""

    def compute_bounds(signal: QualitySignal) -> Column:
        q1, q3 = (
            kll_sketch_get_quantile_double(signal.name, lit(rank))
            for rank in (0.25, 0.75)
        )
        margin = rules.reach * greatest(q3 - q1, lit(signal.least_spread))
        low = q1 - margin if signal.two_sided else lit(0.0)
        return struct(low.alias("low"), (q3 + margin).alias("high")).alias(signal.name)

    eligible_groups = merge_sketches(sketches, *group_cols, rules=rules).where(
        col("n_documents") >= rules.min_documents
    )
    return eligible_groups.select(
        *group_cols, struct(*map(compute_bounds, rules.signals)).alias("fences")
    )


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Run `compute_quality_metrics` and add the group's ``fences``, the signals ``outside`` them, and ``kept``.

    ``earlier`` may hold `sketch_signals` output from previous batches, which then contributes to the bounds. A null
    language or source forms its own group. Null and empty texts fail the base rules. Bounds are inclusive.
    Duplicate rows are all counted and get the same result. Other columns are ignored; empty input returns no rows.
    """
    metrics = checkpoint_to_parquet(compute_quality_metrics(documents, rules))
    sketches = sketch_signals(metrics, rules)
    sketches = checkpoint_to_parquet(
        sketches if earlier is None else sketches.unionByName(earlier)
    )
    for bounds_col, keys in (("own", GROUP_COLUMNS), ("borrowed", GROUP_COLUMNS[:1])):
        metrics = LookupTable.of(
            compute_outlier_bounds(sketches, *keys, rules=rules).toDF(
                *keys, bounds_col
            ),
            *keys,
        ).join(metrics)
    global_bounds = checkpoint_to_parquet(
        compute_outlier_bounds(sketches, rules=replace(rules, min_documents=1))
    )

    def label_outlier(signal: QualitySignal) -> Column:
        bounds = col("fences")[signal.name]
        return when(~signal.value().between(bounds.low, bounds.high), signal.name)

    return (
        metrics.withColumn(
            "fences", coalesce("own", "borrowed", global_bounds.scalar())
        )
        .drop("own", "borrowed")
        .withColumn("outside", array_compact(array(*map(label_outlier, rules.signals))))
        .withColumn("kept", ~col("base_failed") & (size("outside") == 0))
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns unchanged."""
    rejected = (
        evaluate_quality(documents, rules)
        .where("NOT kept")
        .select("document")
        .distinct()
    )
    return attach(documents, document_key(*GROUP_COLUMNS), rejected, "anti")


def judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, whether it is kept, and which signals are outliers for its language and source."""
    evaluated = evaluate_quality(read_documents(spark, sf_dir))
    outlier_signals = array_join("outside", ",").alias("outside")
    return evaluated.select(
        "document.doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        *GROUP_COLUMNS,
        outlier_signals,
    )
