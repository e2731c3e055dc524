"""Starting centres drawn from points, and outlines of clusters."""

import random

import pytest

from ledgerpoint.operators import clustering, outlines, seeding
from ledgerpoint.plans import points as jobs


def cost(points, seeds):
    return sum(row.sse for row in clustering.cluster_sizes(points, seeds).collect())


def clumps(rng):
    """Thirty clumps of very different sizes, far apart."""
    return [(round(rng.gauss(cx, 20)), round(rng.gauss(cy, 20)))
            for i in range(30) for cx, cy in [(rng.randint(0, 50_000), rng.randint(0, 50_000))] for _ in range(5 + i * i // 4)]


def test_seeds_are_points_and_near_their_own_kmeans_result(spark):
    rng = random.Random(1)
    rows = clumps(rng)
    points = spark.createDataFrame(rows, "x long, y long").repartition(3).cache()
    drawn, uniform = [], []
    for seed in range(4):
        found = seeding.seeds_from_points(points, 30, seed)
        seeds = clustering.seed_list(found)
        assert [s[0] for s in seeds] == list(range(30))
        assert len({s[1:] for s in seeds}) == 30 and {s[1:] for s in seeds} <= set(rows)
        drawn.append(cost(points, seeds))
        assert drawn[-1] <= 3 * cost(points, clustering.kmeans(points, seeds).centroids)
        uniform.append(cost(points, [(i, *map(float, p)) for i, p in enumerate(rng.sample(rows, 30))]))
    assert sum(drawn) < sum(uniform) / 4


def test_seeds_do_not_depend_on_order_or_partitions(spark):
    rows = clumps(random.Random(2))
    first = seeding.seeds_from_points(spark.createDataFrame(rows, "x long, y long").repartition(5), 12, 7).collect()
    assert first == seeding.seeds_from_points(spark.createDataFrame(rows[::-1], "x long, y long").coalesce(1), 12, 7).collect()
    assert first != seeding.seeds_from_points(spark.createDataFrame(rows, "x long, y long"), 12, 8).collect()


@pytest.mark.parametrize("rows, expected", [([], []), ([(3, 4)] * 9, [(0, 3.0, 4.0)]),
                                            ([(5, 5), (1, 2), (5, 5), (None, 1)], [(0, 1.0, 2.0), (1, 5.0, 5.0)])])
def test_few_distinct_points_are_all_seeds(spark, rows, expected):
    found = seeding.seeds_from_points(spark.createDataFrame(rows, "x long, y long"), 10, 1)
    assert [tuple(row) for row in found.collect()] == expected


def test_outline_of_lines_and_single_points():
    assert outlines.convex_outline([(2, 2), (2, 2)]) == [(2, 2)]
    assert outlines.convex_outline([(0, 0), (2, 2), (1, 1), (3, 3)]) == [(0, 0), (3, 3)]
    assert outlines.convex_outline([(0, 5), (0, 1), (0, 3)]) == [(0, 1), (0, 5)]
    far = 2**63 - 1
    square = [(-far, -far), (far, -far), (far, far), (-far, far)]
    assert outlines.convex_outline(square[::-1] + [(0, -far), (0, 0), (far, 1)]) == square


def test_outlines_hold_their_clusters(spark, sf_small):
    points = spark.read.parquet(f"{sf_small}/plane_points.parquet")
    seeds = jobs.seeds_of(spark.read.parquet(f"{sf_small}/seed_centroids.parquet"), 1)
    polygons = {}
    for row in sorted(jobs.kmeans_cluster_outlines(points.repartition(4), seeds).collect()):
        polygons.setdefault(row.centroid_id, []).append((row.x, row.y))
        assert row.corner == len(polygons[row.centroid_id]) - 1
    members = {}
    for row in clustering.assign_nearest(points, clustering.kmeans(points, seeds).centroids).collect():
        members.setdefault(row.centroid_id, set()).add((row.x, row.y))
    assert polygons.keys() == members.keys()
    turn = lambda a, b, c: (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    for key, corners in polygons.items():
        assert set(corners) <= members[key] and corners[0] == min(members[key])
        sides = list(zip(corners, corners[1:] + corners[:1]))
        assert all(turn(a, b, p) >= 0 for a, b in sides for p in members[key])
        assert len(corners) < 3 or all(turn(a, b, c) > 0 for (a, b), (_, c) in zip(sides, sides[1:] + sides[:1]))
