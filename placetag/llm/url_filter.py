"""URL filtering against blocklists and allowlists as of each page's fetch time, using only DataFrame functions.

A list is a log of ``list_name, pattern, action, dated_at`` entries, optionally with ``expires_at``. A pattern is a
domain, which also matches its subdomains, plus an optional path, which also matches its subpaths. ``block`` and
``allow`` apply until they expire or are superseded by the list's next entry for the pattern, possibly a ``remove``.

Time is bucketed into slices, and both the window functions and the as-of join are partitioned by pattern and slice.
This avoids skew: neither a pattern with a long history nor a host with a third of all captures lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lead,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    try_url_decode,
    unix_date,
    when,
)

from placetag.llm.documents import attach, bind_once
from placetag.operators.lookup import LookupTable
from placetag.session import checkpoint_to_parquet

# In ascending precedence. Breaks ties between entries with the same date and between equally specific patterns.
ACTIONS = ("remove", "allow", "block")
SLICE_DAYS = 30

# An optional scheme and user, then the host, an optional port, and the path up to any query or fragment.
_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z\d+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_ENTRY_KEY = ("list_name", "pattern")

# Host label separators: the full stop and its ideographic, full-width and half-width forms.
_LABEL_SEPARATORS = "[.。．｡]"


def _part(url_col: str, group: int) -> Column:
    """Extract the host (group 1) or path (group 2). Backslashes are treated as slashes, as in browsers."""
    return regexp_extract(replace(url_col, lit("\\"), lit("/")), _URL, group)


def _normalize_percent_encoding(name: Column) -> Column:
    """Normalize the percent-encoding of a host or path segment. Values not validly encoded as UTF-8 are unchanged."""
    decoded = try_url_decode(replace(name, lit("+"), lit("%2B")))
    escaped = replace(replace(decoded, lit("%"), lit("%25")), lit("/"), lit("%2F"))
    return when(name.contains("%") & ~decoded.contains("\ufffd"), escaped).otherwise(
        name
    )


def _host_labels(url_col: str) -> Column:
    return array_remove(
        split(
            lower(bind_once(_part(url_col, 1), _normalize_percent_encoding)),
            _LABEL_SEPARATORS,
        ),
        "",
    )


def _resolve_parent_segments(segments: Column) -> Column:
    """Remove each ".." segment along with the preceding segment, if any."""

    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(concat(path, array(segment)))

    resolved = aggregate(segments, array().cast("array<string>"), apply_segment)
    return when(array_contains(segments, ".."), resolved).otherwise(segments)


def _path_segments(url_col: str) -> Column:
    segments = transform(split(_part(url_col, 2), "/"), _normalize_percent_encoding)
    return bind_once(
        F.filter(segments, lambda segment: ~segment.isin("", ".")),
        _resolve_parent_segments,
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _slice(time_col: str, days: int) -> Column:
    return floor(unix_date(col(time_col).cast("date")) / days)


def _precedence() -> Column:
    return array_position(lit(list(ACTIONS)), col("action")).alias("precedence")


def build_validity_intervals(
    entries: DataFrame, slice_days: int = SLICE_DAYS
) -> DataFrame:
    """Return ``list_name, pattern, n_labels, n_segments, action, valid_from, valid_to`` per entry that took effect.

    Intervals are start-inclusive and end-exclusive; a null end means the entry is still active. Entries without a
    host, a date or a known action are ignored. Repeated entries are deduplicated, keeping the latest expiry.
    """
    if "expires_at" not in entries.columns:
        entries = entries.withColumn(
            "expires_at", lit(None).cast(entries.schema["dated_at"].dataType)
        )
    parsed = entries.select(
        "list_name",
        _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
            "pattern"
        ),
        size(_host_labels("pattern")).alias("n_labels"),
        size(_path_segments("pattern")).alias("n_segments"),
        _slice("dated_at", slice_days).alias("slice"),
        "dated_at",
        struct(
            _precedence(), "action", isnull("expires_at").alias("endless"), "expires_at"
        ).alias("ruling"),
    ).where("n_labels > 0 AND dated_at IS NOT NULL AND ruling.precedence > 0")
    deduplicated = parsed.groupBy(*parsed.columns[:-1]).agg(
        F.max("ruling").alias("ruling")
    )

    # An entry's successor is the next entry in the same slice, or else the first entry of the next non-empty slice.
    slices = deduplicated.groupBy(*_ENTRY_KEY, "slice").agg(
        F.min("dated_at").alias("opening")
    )
    next_slice_start = lead("opening").over(
        Window.partitionBy(*_ENTRY_KEY).orderBy("slice")
    )
    sentinels = slices.select(
        *_ENTRY_KEY, "slice", next_slice_start.alias("dated_at")
    ).where("dated_at IS NOT NULL")
    next_dated_at = lead("dated_at").over(
        Window.partitionBy(*_ENTRY_KEY, "slice").orderBy("dated_at")
    )
    intervals = deduplicated.unionByName(sentinels, allowMissingColumns=True).select(
        *_ENTRY_KEY,
        "n_labels",
        "n_segments",
        "ruling.action",
        col("dated_at").alias("valid_from"),
        least(next_dated_at, col("ruling.expires_at")).alias("valid_to"),
    )
    return intervals.where(
        "action <> 'remove' AND (valid_to IS NULL OR valid_from < valid_to)"
    )


def _explode_candidate_patterns(
    visits: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Return one row per ``pattern`` matching a visit's URL, skipping those longer than the longest listed pattern."""

    def explode_lengths(min_length: int, array_col: str, max_length: int) -> Column:
        return explode(
            sequence(lit(min_length), least(size(array_col), lit(max_length)))
        )

    parsed = visits.withColumns(
        {"labels": _host_labels("url"), "segments": _path_segments("url")}
    ).where("size(labels) > 0")
    hosts = parsed.withColumn("tail", explode_lengths(1, "labels", max_labels))
    paths = hosts.withColumn("head", explode_lengths(0, "segments", max_segments))
    pattern = _build_pattern(
        F.slice("labels", -col("tail"), "tail"), F.slice("segments", 1, "head")
    )
    return paths.select(*visits.columns, pattern.alias("pattern"))


def evaluate_captures(
    captures: DataFrame, entries: DataFrame, slice_days: int = SLICE_DAYS
) -> DataFrame:
    """Match each capture's ``url`` against the entries that were active at its ``fetched_at``.

    Adds the winning entry's ``list_name, pattern, action, valid_from, valid_to``, the active match count
    ``n_entries``, and ``kept``. The longest domain wins, then the longest path, then a block, then the last list
    by name. Scheme, user, port, query, fragment, host case and percent-encoding are ignored, and "." and ".."
    in a path are resolved. Captures with no matching entry, no URL or no fetch time are kept.
    Each input row is returned exactly once, with its other columns preserved.
    """
    intervals = LookupTable.of(
        build_validity_intervals(entries, slice_days),
        "pattern",
        labels=F.max("n_labels"),
        segments=F.max("n_segments"),
    )
    visits = checkpoint_to_parquet(
        captures.select("url", "fetched_at").dropna().distinct()
    )
    candidates = _explode_candidate_patterns(
        visits, intervals.measures["labels"] or 1, intervals.measures["segments"] or 0
    )
    candidates = candidates.withColumn("slice", _slice("fetched_at", slice_days))

    # Bucket each interval by its starting slice. At most one per list, pattern and slice can extend past that
    # slice, and it is replicated to the later slices in which its pattern was visited.
    first_slice = _slice("valid_from", slice_days)
    last_slice = _slice("valid_to", slice_days)
    multi_slice = intervals.reshaped(
        intervals.table.where(~last_slice.eqNullSafe(first_slice))
    )
    overlaps_slice = col("slice").between(
        first_slice + 1, coalesce(last_slice, "slice")
    )
    replicated = multi_slice.join(
        candidates.select("pattern", "slice").distinct(), "inner", where=overlaps_slice
    )
    bucketed = intervals.table.withColumn("slice", first_slice).unionByName(replicated)
    is_active = expr(
        "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
    )
    matches = LookupTable.of(bucketed, "pattern", "slice").join(
        candidates, "inner", where=is_active
    )

    visit_key = struct("url", "fetched_at")
    output_cols = [*_ENTRY_KEY, "action", "valid_from", "valid_to"]
    decisions = matches.groupBy(visit_key.alias("visit")).agg(
        F.max(struct("n_labels", "n_segments", _precedence(), *output_cols)).alias(
            "deciding"
        ),
        count("*").alias("n_entries"),
    )
    decisions = decisions.select(
        "visit", *(f"deciding.{name}" for name in output_cols), "n_entries"
    )
    return attach(captures, visit_key, decisions).withColumns(
        {
            "n_entries": coalesce("n_entries", lit(0)),
            "kept": ~col("action").eqNullSafe("block"),
        }
    )
