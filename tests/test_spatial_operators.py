"""Compare spatial operators with brute-force results on random points in edge-case locations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from streetledger.functions.geo import CENTRE_COLUMNS, POINT_COLUMNS
from streetledger.operators import neighbours
from streetledger.operators.clusters import cluster_by_distance, select_spaced_points
from streetledger.operators.hexagons import hex_centre, lattice_steps, with_hex_cell
from streetledger.operators.polygons import polygon_join
from streetledger.operators.radius import (
    as_centres,
    radius_anti_join,
    radius_join,
    varying_radius_join,
    within_radius,
)
from tests.builders import make_df
from tests.by_hand import great_circle_distance_m
from tests.compare import assert_same_rows, collect_rows

POSITION_SCHEMA = "latitude double, longitude double"


@pytest.fixture
def places(spark):
    """Return a factory that builds a DataFrame from (latitude, longitude) pairs."""
    return lambda points: make_df(spark, POSITION_SCHEMA, points)


def random_points(seed: int, points_per_region: int) -> list[tuple[float, float]]:
    """Generate points in a town, across the antimeridian, on the equator and at both poles."""
    uniform = random.Random(seed).uniform
    points = [(90.0, 0.0), (-90.0, 20.0), (10.0, 180.0)] if seed % 2 else []
    for _ in range(points_per_region):
        points += [
            (uniform(54.59, 54.61), uniform(-5.95, -5.91)),
            (uniform(9.99, 10.01), uniform(359.99, 360.01) % 360 - 180),
            (uniform(-0.005, 0.005), uniform(-0.005, 0.005)),
            (uniform(89.99, 90), uniform(-180, 180)),
            (uniform(-90, -89.98), uniform(-180, 180)),
        ]
    return points


@pytest.mark.parametrize("radius_m", [-1, 0, 500, 3_000_000])
def test_radius_join_finds_each_pair_once(places, radius_m):
    points = random_points(1, 40)
    centres = random_points(2, 8) + points[:5]
    pairs_df = radius_join(places(points), as_centres(places(centres)), radius_m)
    expected = [
        (*c, *p)
        for c in centres
        for p in points
        if great_circle_distance_m(c, p) <= radius_m
    ]
    assert_same_rows(pairs_df.select(*CENTRE_COLUMNS, *POINT_COLUMNS), expected)


def test_radius_join_handles_per_centre_radii_and_skewed_cells(
    spark, places, as_if_large
):
    points = random_points(3, 30)
    radii = itertools.cycle([-5, 0, 300, 20_000, 20_001, 90_000, 5_000_000, 2**31 - 1])
    centres = [
        (*centre, radius)
        for centre, radius in zip(random_points(4, 16), radii, strict=False)
    ]
    centres_df = as_centres(make_df(spark, f"{POSITION_SCHEMA}, reach int", centres))
    pairs_df = varying_radius_join(places(points), centres_df, "reach")
    expected = [
        (*c, *p)
        for c in centres
        for p in points
        if great_circle_distance_m(c, p) <= c[2]
    ]
    assert_same_rows(
        pairs_df.select(*CENTRE_COLUMNS, "reach", *POINT_COLUMNS), expected
    )


def test_radius_anti_join_returns_unmatched_points(places):
    points = random_points(5, 30)
    centres = random_points(6, 2)
    unmatched_df = radius_anti_join(places(points), as_centres(places(centres)), 600)
    assert_same_rows(
        unmatched_df,
        [
            p
            for p in points
            if all(great_circle_distance_m(c, p) > 600 for c in centres)
        ],
    )


@pytest.mark.parametrize(
    "centre", [(54.6, -5.93), (10.0, 179.999), (10.0, -180.0), (89.997, 30.0)]
)
def test_bounding_box_filter_keeps_all_points_within_radius(places, centre):
    points = random_points(7, 80)
    points_df = places([*points, (None, centre[1]), (centre[0], centre[1] + 360.1)])
    result_df = within_radius(points_df, *centre, 700).select(*POINT_COLUMNS)
    assert_same_rows(
        result_df,
        [point for point in points if great_circle_distance_m(centre, point) <= 700],
    )


def test_nearest_neighbour_is_exact_in_dense_cells(spark, places, monkeypatch):
    monkeypatch.setattr(neighbours, "CROWDED_CELL", 3)
    points = [
        (*point, f"n{index:03}") for index, point in enumerate(random_points(8, 60))
    ]
    points += [(*points[0][:2], f"a{index}") for index in range(6)]
    centres = [*random_points(10, 25), (30.0, 30.0), points[0][:2]]
    points_df = make_df(spark, f"{POSITION_SCHEMA}, name string", points)
    nearest_df = neighbours.nearest_within(
        as_centres(places(centres)), points_df, 800, "name"
    )
    nearest_by_centre = {
        centre: min((great_circle_distance_m(centre, p), p[2]) for p in points)
        for centre in centres
    }
    expected = [
        (*centre, name)
        for centre, (distance, name) in nearest_by_centre.items()
        if distance <= 800
    ]
    assert_same_rows(nearest_df.select(*CENTRE_COLUMNS, "name"), expected)


def test_max_weight_neighbour_is_exact_in_dense_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CROWDED_CELL", 3)
    points = [(*point, index % 4) for index, point in enumerate(random_points(12, 70))]
    points_df = make_df(spark, f"{POSITION_SCHEMA}, weight long", points)
    max_weight_df = neighbours.max_weight_within(
        as_centres(points_df.drop("weight")), points_df, 600, "weight"
    )
    expected = [
        (
            *c[:2],
            *min(
                (p for p in points if great_circle_distance_m(c, p) <= 600),
                key=lambda p: (-p[2], p),
            ),
        )
        for c in points
    ]
    assert_same_rows(max_weight_df, expected)


def test_clusters_match_connected_components_including_long_chains(places):
    points = random_points(14, 50) + [
        (-1 + step * 0.0013, 40.0) for step in range(1500)
    ]
    labels = {
        p[:2]: p[2] for p in collect_rows(cluster_by_distance(places(points), 150))
    }
    components = {point: {point} for point in points[:250]}
    for a, b in itertools.combinations(points[:250], 2):
        if great_circle_distance_m(a, b) <= 150:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    components[points[-1]] = set(points[250:])
    for point, component in components.items():
        assert {
            other for other in points if labels[other] == labels[point]
        } == component


def test_spaced_points_are_separated_cover_input_and_are_deterministic(places):
    points = random_points(15, 60)
    selected = collect_rows(select_spaced_points(places(points), 900))
    assert all(
        great_circle_distance_m(a, b) > 900
        for a, b in itertools.combinations(selected, 2)
    )
    assert all(
        any(great_circle_distance_m(point, centre) <= 900 for centre in selected)
        for point in points
    )
    assert_same_rows(select_spaced_points(places(points[::-1] * 2), 900), selected)


def test_polygon_join_matches_ray_casting_for_any_polygon_size(
    spark, places, as_if_large
):
    uniform = random.Random(16).uniform
    rings = [
        [
            (54.6 + uniform(-size, size), -5.93 + uniform(-size, size))
            for _ in range(num_vertices)
        ]
        for size in (0.004, 0.02, 1, 500)
        for num_vertices in (3, 7, 60)
    ]
    points = random_points(17, 60)

    def is_inside(point, ring) -> bool:
        edges = (sorted(edge) for edge in itertools.pairwise([*ring, ring[0]]))
        return 1 & sum(
            y0 <= point[0] < y1
            and (point[1] - x0) * (y1 - y0) < (x1 - x0) * (point[0] - y0)
            for (y0, x0), (y1, x1) in edges
        )

    polygons_df = make_df(
        spark, "id long, ring array<struct<lat:double,lng:double>>", enumerate(rings)
    )
    expected = [
        (n, *p) for n, ring in enumerate(rings) for p in points if is_inside(p, ring)
    ]
    assert_same_rows(polygon_join(places(points), polygons_df, "id"), expected)


def test_hexagons_tile_the_globe(spark):
    uniform_points_df = spark.range(40_000).selectExpr(
        "degrees(asin((id + 0.5d) / 20000 - 1)) AS latitude",
        "id * 137.50776405d % 360 - 180 AS longitude",
    )
    cell_counts_df = (
        with_hex_cell(uniform_points_df, 2_000_000).groupBy("hex_cell").count()
    )
    cells = collect_rows(cell_counts_df.select(*hex_centre(col("hex_cell")), "count"))
    assert len(cells) == 10 * lattice_steps(2_000_000) ** 2 + 2
    assert max(cell[2] for cell in cells) < 2.5 * min(cell[2] for cell in cells)
    neighbour_counts = Counter(
        sum(0 < great_circle_distance_m(cell, other) < 2_300_000 for other in cells)
        for cell in cells
    )
    assert neighbour_counts == {5: 12, 6: len(cells) - 12}


def test_hex_centre_is_near_point_and_maps_to_same_cell(places):
    points = [
        *random_points(19, 100),
        (0.0, 0.0),
        (0.0, 90.0),
        (58.28252558853899, 90.0),
    ]
    cells_df = with_hex_cell(places(points), 500)
    rows = collect_rows(cells_df.select("*", *hex_centre(col("hex_cell"))))
    assert all(great_circle_distance_m(row[:2], row[3:]) < 360 for row in rows)
    centres_df = places([row[3:] for row in rows])
    assert [row[2] for row in collect_rows(with_hex_cell(centres_df, 500))] == [
        row[2] for row in rows
    ]
