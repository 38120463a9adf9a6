"""Tests comparing the distributed algorithms with brute-force implementations on random synthetic inputs."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy
import pytest

from placetag import NearestCityIndex
from placetag.model import REGISTER_SCHEMA
from placetag.operators.graph import (
    connected_components,
    resolve_chains,
    propagate_labels,
)
from placetag.operators.ranking import exact_quantiles
from placetag.operators.spelling import find_similar_names
from placetag.operators.timeline import (
    with_time_slices,
    merge_into_intervals,
    with_previous_value,
)
from placetag.plans.curation.spellings import cluster_terms
from tests.helpers import collect_row_counts


@pytest.fixture
def generator():
    return random.Random(7)


def haversine(latitude, longitude, latitudes, longitudes):
    dlat = numpy.radians(latitudes - latitude)
    dlon = numpy.radians(longitudes - longitude)
    lon_term = (
        math.cos(math.radians(latitude))
        * numpy.cos(numpy.radians(latitudes))
        * numpy.sin(dlon / 2) ** 2
    )
    return (
        2
        * 6371
        * numpy.arcsin(
            numpy.sqrt(numpy.minimum(numpy.sin(dlat / 2) ** 2 + lon_term, 1))
        )
    )


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_label_propagation(edges, seeds):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    result = {node: (label, 0, None) for node, label in seeds}
    for iteration in itertools.count(1):
        new_labels = {}
        for node in neighbours.keys() - result.keys():
            if votes := Counter(
                result[neighbour][0]
                for neighbour in neighbours[node]
                if neighbour in result
            ):
                label = min(votes, key=lambda candidate: (-votes[candidate], candidate))
                new_labels[node] = (label, iteration, votes[label])
        if not new_labels:
            return Counter((node, *assignment) for node, assignment in result.items())
        result |= new_labels


def test_nearest_city_is_exact_in_clusters_at_poles_and_across_antimeridian(
    frame, generator
):
    def sample_points(latitude, longitude, spread, count):
        offsets = [
            (generator.uniform(-spread, spread), generator.uniform(-spread, spread))
            for _ in range(count)
        ]
        return [
            (
                max(-90.0, min(90.0, latitude + dlat)),
                (longitude + dlon + 180) % 360 - 180,
            )
            for dlat, dlon in offsets
        ]

    areas = [(48, 2, 0.01), (-17, 180, 2), (89, 0, 5), (0, 45, 1), (0, 0, 180)]
    city_coords = [coords for area in areas for coords in sample_points(*area, 60)]
    points = [point for area in areas for point in sample_points(*area, 400)] + [
        (90.0, 0.0),
        (-90.0, 7.0),
        (45.0, -180.0),
        *city_coords,
    ]
    register_df = frame(
        [
            (index, "c", None, None, "k", None, *coords, 1)
            for index, coords in enumerate(city_coords * 2)
        ],
        REGISTER_SCHEMA,
    )

    result_rows = (
        NearestCityIndex(register_df, cities_per_cell=8)
        .attach(frame(points, "latitude double, longitude double"))
        .collect()
    )
    assert len(result_rows) == len(points)
    for row in result_rows:
        distances = haversine(row.latitude, row.longitude, *numpy.array(city_coords).T)
        assert (
            row.nearest.city_id
            == numpy.flatnonzero(distances <= distances.min() + 1e-9)[0]
        )
        assert row.nearest.distance_km == pytest.approx(distances.min(), abs=1e-6)


def test_nearest_city_preserves_rows_with_no_match_or_invalid_coordinates(frame):
    points_df = frame(
        [(1.0, 1.0), (0.0, 0.0), (None, 1.0), (math.nan, 1.0), (1.0, 181.0)],
        "latitude double, longitude double",
    )
    for coords, expected in [
        ((None, None), {(None,): 5}),
        ((-1.0, -179.0), {(None,): 4, (9,): 1}),
    ]:
        index = NearestCityIndex(
            frame([(9, "c", None, None, "k", None, *coords, 1)], REGISTER_SCHEMA)
        )
        assert (
            collect_row_counts(index.attach(points_df).select("nearest.city_id"))
            == expected
        )


def test_quantiles_are_exact_after_multiple_refinement_passes(frame, generator):
    groups = {
        "spread": [generator.lognormvariate(0, 3) for _ in range(3000)],
        "copies": [5.0] * 900 + [generator.random() for _ in range(100)],
        "single": [2.0],
        "pair": [1.0, 2.0],
    }
    df = frame(
        [(name, value) for name, values in groups.items() for value in values],
        "name string, value double",
    )
    probabilities = {"least": 0, "median": 0.5, "high": 0.9, "most": 1}
    actual = {
        row[0]: row[1:]
        for row in exact_quantiles(
            df, "name", "value", probabilities, bins=50
        ).collect()
    }
    assert actual == {
        name: pytest.approx(tuple(numpy.quantile(values, list(probabilities.values()))))
        for name, values in groups.items()
    }


def test_timeline_operators_handle_slice_boundaries(frame, generator):
    timelines = {
        key: [
            (datetime(2021, 1, 1) + timedelta(minutes=minute), generator.choice("aaab"))
            for minute in sorted(generator.sample(range(3000), size))
        ]
        for key, size in enumerate([900, 40, 1])
    }
    schema = "key int, at timestamp_ntz, value string"
    events = [
        (key, *event) for key, timeline in timelines.items() for event in timeline
    ]

    expected = Counter()
    for key, timeline in timelines.items():
        runs = [
            list(run)
            for _, run in itertools.groupby(timeline, key=lambda event: event[1])
        ]
        for run_number, (run, next_run) in enumerate(
            zip(runs, [*runs[1:], [(None, None)]]), start=1
        ):
            expected[
                key, run_number, run[0][1], run[0][0], next_run[0][0], len(run)
            ] += 1
    assert (
        collect_row_counts(
            merge_into_intervals(frame(events, schema), "key", "at", "value")
        )
        == expected
    )

    sparse_df = frame(
        [(key, ts, None if value == "a" else value) for key, ts, value in events],
        schema,
    )
    assert collect_row_counts(
        with_previous_value(sparse_df, "key", "at", "value").select(
            "key", "at", "previous.at"
        )
    ) == Counter(
        (
            key,
            ts,
            max(
                (
                    other_ts
                    for other_ts, value in timelines[key]
                    if other_ts < ts and value == "b"
                ),
                default=None,
            ),
        )
        for key, ts, _ in events
    )


def test_time_slices_stay_balanced_with_subsecond_burst(spark):
    offset = "if(id % 3 = 0, id * INTERVAL 1 MICROSECOND, id * INTERVAL 10 MINUTE)"
    df = spark.range(90_000).selectExpr(
        f"TIMESTAMP_NTZ '2021-01-01 00:00:00' + {offset} AS at"
    )
    assert (
        max(
            row["count"]
            for row in with_time_slices(df, "at").groupBy("_slice").count().collect()
        )
        < 90_000 / 50
    )


def test_find_similar_names_matches_brute_force(frame, generator):
    terms, names = (
        {
            "".join(generator.choices("abé𝐀", k=generator.randint(0, 8)))
            for _ in range(200)
        }
        for _ in range(2)
    )
    pairs_df = find_similar_names(
        frame(zip(terms), "term string"), frame(zip(names), "name string"), 2
    )
    all_pairs = {
        (term, name, edit_distance(term, name)) for term in terms for name in names
    }
    assert set(collect_row_counts(pairs_df)) == {
        pair for pair in all_pairs if pair[2] <= 2
    }


def test_term_clusters_are_connected_components_at_edit_distance_one(frame, generator):
    terms = {
        "".join(generator.choices("abc𝐀", k=generator.randint(4, 7)))
        for _ in range(400)
    }
    counts = {term: generator.randint(1, 3) for term in sorted(terms)} | {
        "x" * 150: 1,
        "x" * 151: 2,
    }
    long_terms = [term for term in counts if len(term) >= 5]
    components = find_connected_components(
        counts,
        [
            pair
            for pair in itertools.combinations(long_terms, 2)
            if edit_distance(*pair) == 1
        ],
    )
    assert collect_row_counts(
        cluster_terms(frame(counts.items(), "term string, row_count bigint"))
    ) == Counter(
        (
            term,
            counts[term],
            min(component, key=lambda member: (-counts[member], member)),
            len(component),
        )
        for term, component in components.items()
    )


def test_long_terms_are_compared_without_truncation(frame, generator):
    long_term = "".join(generator.choices("abcdé", k=100_000))
    terms_df = frame(
        [(long_term + "x", 1), (long_term + "y", 2), ("zz" + long_term, 3)],
        "term string, row_count bigint",
    )
    assert dict(
        cluster_terms(terms_df).select("row_count", "cluster_size").collect()
    ) == {1: 2, 2: 2, 3: 1}


def test_connected_components_on_chain_star_and_random_graphs(frame, generator):
    chain = generator.sample(range(300), 300)
    edges = [*itertools.pairwise(chain), *((999, leaf) for leaf in range(400, 600))]
    edges += [tuple(generator.sample(range(1000, 1200), 2)) for _ in range(120)]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        frame(edges + edges[:5] + [(7, 7)], "node long, neighbour long")
    )
    assert collect_row_counts(result_df) == Counter(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(frame, generator):
    edges = {node: node + 1 for node in range(70)} | {
        100: 100,
        101: 100,
        102: 103,
        103: 102,
        104: 102,
    }
    edges |= {node: generator.randrange(200, 270) for node in range(200, 260)}

    def traverse(node):
        for hops in range(len(edges) + 1):
            if edges.get(node, node) == node:
                return node, hops, False
            node = edges[node]
        return None, None, True

    result_df = resolve_chains(frame(edges.items(), "source int, target int"))
    assert collect_row_counts(result_df) == Counter(
        (node, *traverse(node)) for node in edges
    )


def test_label_propagation_matches_brute_force(frame, generator):
    edges = [tuple(generator.sample(range(120), 2)) for _ in range(170)] + list(
        itertools.pairwise(range(119, 132))
    )
    seeds = [(node, generator.choice("abc")) for node in [*range(8), 500]]
    result_df = propagate_labels(
        frame(edges * 2, "node int, neighbour int"),
        frame(seeds, "node int, label string"),
    )
    assert collect_row_counts(result_df) == brute_force_label_propagation(edges, seeds)
