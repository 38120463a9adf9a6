"""Exact nearest-city search as an equi-join.

The globe is divided into grid cells, each holding only the candidate cities that could be nearest to some
point in it. Cells with too many candidates are split recursively. Each point is then joined to the leaf cell
that contains it and compared with that cell's candidates, regardless of its distance from any city.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from placetag.functions.geo import (
    distance_km,
    has_valid_point,
    squared_chord_sql,
    unit_vector,
)
from placetag.model import LEVELS
from placetag.operators.lookup import LookupTable
from placetag.session import checkpoint_and_measure, get_shuffle_parallelism

# Each split divides a cell into 4 x 4 children, starting from the two hemispheres. At depth 12 a cell is
# about a metre wide and is not split further.
_SPLIT_FACTOR = 4
_MAX_DEPTH = 12

# For registers of up to this many cities, job startup overhead dominates, so each job performs more splits.
_SMALL_REGISTER_THRESHOLD = 10_000

# Cells more than this many cell widths from every city are not split. Along the bisector between two dense
# clusters, and near the poles, splitting would multiply the cells without reducing their candidates.
_REMOTE_WIDTHS = 4

# Distances that differ by less than this fraction of the earth's radius (six micrometres) count as ties.
_TIE_TOLERANCE = 1e-12

# Sentinel cell ID for rows that cannot have a nearest city.
_NO_CELL = -1


def _cell_width(depth: int) -> str:
    """Return the cell width in degrees at ``depth`` as an SQL literal."""
    return f"{180 / _SPLIT_FACTOR**depth!r}D"


def _cell_id(depth: int, row: str, column: str) -> str:
    return f"shiftleft({depth}L, 56) + shiftleft({row}, 28) + {column}"


def _cell_of_point(depth: int) -> Column:
    num_rows = _SPLIT_FACTOR**depth
    row = f"least(floor((latitude + 90) / {_cell_width(depth)}), {num_rows - 1})"
    column = (
        f"least(floor((longitude + 180) / {_cell_width(depth)}), {2 * num_rows - 1})"
    )
    return expr(_cell_id(depth, row, column))


def _cut(candidates: DataFrame, depth: int) -> DataFrame:
    """Split each ``crowded`` cell into children at ``depth``, copying its candidates to every child."""
    row = f"row * {_SPLIT_FACTOR} + child DIV {_SPLIT_FACTOR}"
    column = f"col * {_SPLIT_FACTOR} + child % {_SPLIT_FACTOR}"
    return candidates.selectExpr(
        "*",
        f"explode(if(crowded, sequence(0, {_SPLIT_FACTOR**2 - 1}), array(0))) AS child",
    ).selectExpr(
        f"if(crowded, {_cell_id(depth, row, column)}, _cell) AS _cell",
        f"if(crowded, {depth}, depth) AS depth",
        f"{row} AS row",
        f"{column} AS col",
        "region",
        "site",
        "crowded",
    )


def _prune_candidates(
    candidates: DataFrame, depth: int, cities_per_cell: int
) -> DataFrame:
    """Prune the candidates of newly split cells, and flag cells that need another split as ``crowded``.

    A city cannot be the nearest if the whole cell lies beyond the bisecting plane between it and the cell's
    ``leader``, the city nearest to the cell centre.
    """
    latitude = f"(row + 0.5D) * {_cell_width(depth)} - 90"
    longitude = f"(col + 0.5D) * {_cell_width(depth)} - 180"
    with_distance = candidates.withColumn(
        "centre", unit_vector(latitude, longitude)
    ).selectExpr(*candidates.columns, f"{squared_chord_sql('centre', 'site')} AS gap")
    cell_window = "OVER (PARTITION BY _cell, region)"
    leader_fields = ", ".join(
        f"min_by(site.{axis}, gap) {cell_window} AS {axis}" for axis in "xyz"
    )
    with_leader = with_distance.selectExpr(
        "*",
        f"struct({leader_fields}) AS leader",
        f"gap - min(gap) {cell_window} AS behind",
    )

    radius = f"radians({_cell_width(depth)} / 2) * sqrt(1 + cos(radians({latitude})))"
    pruned = with_leader.where(
        f"NOT crowded OR behind <= 2 * {radius} * sqrt({squared_chord_sql('site', 'leader')}) + 10 * {_TIE_TOLERANCE}"
    )
    is_remote = f"sqrt(gap - behind) > {_REMOTE_WIDTHS} * radians({_cell_width(depth)}) * cos(radians({latitude}))"
    should_split = f"count(*) {cell_window} > {cities_per_cell} AND NOT {is_remote} AND depth < {_MAX_DEPTH}"
    return pruned.withColumn("crowded", expr(f"crowded AND {should_split}")).select(
        *candidates.columns
    )


def _build_leaf_cells(
    sites: DataFrame, cities_per_cell: int, splits_per_job: int
) -> tuple[DataFrame, list[int]]:
    """Split cells until none is ``crowded``. Return the leaf cells' ``_cell, site`` rows and their depths."""
    candidates = sites.selectExpr(
        "site", "0L AS row", "explode(array(0L, 1L)) AS col"
    ).selectExpr("*", "col AS _cell", "col AS region", "0 AS depth", "true AS crowded")
    leaf_dfs, depths = [], []
    for first_depth in range(1, _MAX_DEPTH + 1, splits_per_job):
        for depth in range(first_depth, first_depth + splits_per_job):
            candidates = _cut(candidates, depth)
            if depth == first_depth:
                # Later splits in this job stay within these regions, so they need no further shuffle.
                regions = candidates.withColumn("region", col("_cell"))
                candidates = regions.repartition(
                    get_shuffle_parallelism(sites.sparkSession), "region"
                )
            candidates = _prune_candidates(candidates, depth, cities_per_cell)
        candidates, metrics = checkpoint_and_measure(
            candidates,
            crowded=count_if("crowded"),
            depths=expr("collect_set(if(crowded, NULL, depth))"),
        )
        leaf_dfs.append(candidates.where("NOT crowded").select("_cell", "site"))
        depths += sorted(metrics["depths"])
        if not metrics["crowded"]:
            break
        candidates = candidates.where("crowded")
    return reduce(DataFrame.union, leaf_dfs), depths


class NearestCityIndex:
    """A spatial index over a city register. It depends only on the register, so it can be reused across tables."""

    def __init__(self, register: DataFrame, cities_per_cell: int = 32):
        valid_cities = register.where(has_valid_point()).select(
            "city_id", *LEVELS, "latitude", "longitude"
        )
        cities = valid_cities.groupBy("latitude", "longitude").agg(
            F.min(struct(*valid_cities.columns)).alias("_city")
        )
        self._cities = LookupTable.of(
            cities.select("_city.city_id", "_city"), "city_id"
        )

        site = unit_vector("_city.latitude", "_city.longitude").withField(
            "city_id", col("city_id")
        )
        sites = self._cities.table.select(site.alias("site"))
        splits_per_job = 4 if self._cities.row_count <= _SMALL_REGISTER_THRESHOLD else 2
        candidates, self._depths = _build_leaf_cells(
            sites, cities_per_cell, splits_per_job
        )
        sentinel_cell = register.sparkSession.sql(
            f"SELECT {_NO_CELL}L AS _cell, NULL AS site"
        )
        cells = (
            candidates.union(sentinel_cell)
            .groupBy("_cell")
            .agg(collect_list("site").alias("_sites"))
        )
        self._cells = LookupTable.of(cells, "_cell")

    def attach(self, df: DataFrame, into: str = "nearest") -> DataFrame:
        """Add the city nearest to each row's coordinates as a struct that includes ``distance_km``.

        The struct is null for rows without valid coordinates. Ties are broken by the lowest ``city_id``.
        """
        cell_ids = array(lit(_NO_CELL).cast("long"))
        if self._depths:
            cell_ids = when(
                has_valid_point(), array(*map(_cell_of_point, self._depths))
            ).otherwise(cell_ids)
        with_candidates = self._cells.join(
            df.withColumn("_cell", explode(cell_ids)), "inner"
        )
        with_point = with_candidates.withColumn(
            "_point", unit_vector("latitude", "longitude")
        )
        sort_key = f"struct(rint(sqrt({squared_chord_sql('_point', 'site')}) / {_TIE_TOLERANCE}) AS chord, site.city_id AS city_id)"
        with_city_id = with_point.selectExpr(
            "*", f"array_min(transform(_sites, site -> {sort_key})).city_id AS _city_id"
        )
        joined = self._cities.join(
            with_city_id.drop("_cell", "_sites", "_point"), on=["_city_id"]
        )
        distance = distance_km(
            "latitude", "longitude", "_city.latitude", "_city.longitude"
        )
        return joined.withColumn(
            into, col("_city").withField("distance_km", distance)
        ).drop("_city_id", "_city")
