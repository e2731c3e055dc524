"""Point mining: radius queries, outliers and k-means."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerpoint.operators import clustering
from ledgerpoint.plans import points as pp
from ledgerpoint.plans.sql import reference_sql
from tests.helpers import assert_same_rows, duck, sql_rows

SQL_CHECKED = ["duplicate_points", "grid_cell_counts", "neighbor_counts", "radius_pairs",
               "distance_outliers", "assign_nearest_centroid", "kmeans_single_round",
               "outlier_count_by_radius"]


@pytest.mark.parametrize("name", SQL_CHECKED)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_point_query_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    df = getattr(pp, f"run_{name}")(spark, data_dir)
    assert_same_rows(df, sql_rows(data_dir, reference_sql(name)))


def _pts(spark, rows):
    return spark.createDataFrame(rows, "x long, y long")


OUTLIER_FIXTURE = [(5, 3), (10, 3), (29, 29), (32, 33), (50, 50), (50, 50), (100, 100), (-3, 70)]


def _brute_neighbors(rows, r):
    arr = np.array(rows, dtype=np.int64)
    d2 = ((arr[:, None, :] - arr[None, :, :]) ** 2).sum(axis=2)
    return (d2 <= r * r).sum(axis=1) - 1


def test_radii_share_one_scan(spark, sf_small):
    found = pp.run_outlier_count_by_radius(spark, sf_small)
    found.collect()
    final_plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final_plan.count("FileScan parquet") <= 2


def test_kmeans_fixture_tie_and_empty_cluster(spark):
    pts = _pts(spark, [(0, 0), (0, 2), (10, 0), (10, 2), (5, 1)])
    seeds = spark.createDataFrame([(0, 0.0, 1.0), (1, 10.0, 1.0), (2, 100.0, 100.0)],
                                  "centroid_id int, cx double, cy double")
    run = clustering.kmeans(pts, seeds)
    assert len(run.rounds) - 1 == 2
    assert run.centroids == [(0, 5 / 3, 1.0), (1, 10.0, 1.0)]


def _numpy_kmeans(pts, seeds, max_rounds=6, tol=0.1):
    pts = np.array(pts, dtype=np.float64)
    cur = sorted(seeds)
    for _ in range(max_rounds):
        ids = np.array([c[0] for c in cur])
        cen = np.array([[c[1], c[2]] for c in cur])
        d2 = ((pts[:, None, :] - cen[None, :, :]) ** 2).sum(axis=2)
        lab = ids[np.argmin(d2, axis=1)]
        new = []
        for cid in ids:
            m = lab == cid
            if m.any():
                sx = int(pts[m, 0].astype(np.int64).sum())
                sy = int(pts[m, 1].astype(np.int64).sum())
                new.append((int(cid), sx / int(m.sum()), sy / int(m.sum())))
        done = clustering.moved_at_most(cur, new, tol)
        cur = new
        if done:
            break
    return cur


@pytest.mark.parametrize("seed_set", [1, 2, 4])
def test_kmeans_matches_numpy(spark, sf_mid, seed_set):
    con = duck(sf_mid)
    pts = con.execute("SELECT x, y FROM plane_points").fetchall()
    seeds = con.execute(f"SELECT centroid_id, cx, cy FROM seed_centroids WHERE seed_set = {seed_set}").fetchall()
    expected = _numpy_kmeans(pts, [(int(a), float(b), float(c)) for a, b, c in seeds])
    got = pp.run_kmeans_from_seeds(spark, sf_mid, seed_set).collect()
    got = sorted((r.centroid_id, r.cx, r.cy) for r in got)
    assert [g[0] for g in got] == [e[0] for e in expected]
    for g, e in zip(got, expected):
        assert g[1] == pytest.approx(e[1], abs=1e-9) and g[2] == pytest.approx(e[2], abs=1e-9)


def test_kmeans_all_sets_equal_single_runs(spark, sf_mid):
    every = {(r.seed_set, r.centroid_id): (r.cx, r.cy)
             for r in pp.run_kmeans_all_seed_sets(spark, sf_mid).collect()}
    for seed_set in [1, 2, 3, 4]:
        single = pp.run_kmeans_from_seeds(spark, sf_mid, seed_set).collect()
        for r in single:
            assert every[(seed_set, r.centroid_id)] == pytest.approx((r.cx, r.cy), abs=1e-9)
        assert sum(1 for key in every if key[0] == seed_set) == len(single)


def test_kmeans_history_and_summary_laws(spark, sf_mid):
    history = pp.run_kmeans_round_history(spark, sf_mid, 1)
    last = history.agg(F.max("round")).first()[0]
    final = {(r.centroid_id, r.cx, r.cy) for r in pp.run_kmeans_from_seeds(spark, sf_mid, 1).collect()}
    assert {(r.centroid_id, r.cx, r.cy) for r in history.where(F.col("round") == last).collect()} == final
    n_points = spark.read.parquet(f"{sf_mid}/plane_points.parquet").count()
    for rnd in range(1, last + 1):
        assert history.where(F.col("round") == rnd).agg(F.sum("n")).first()[0] == n_points
    summary = pp.run_kmeans_cluster_summary(spark, sf_mid, 1)
    assert summary.agg(F.sum("n")).first()[0] == n_points
    seeds = pp.seeds_of(spark.read.parquet(f"{sf_mid}/seed_centroids.parquet"), 1)
    start = clustering.assign_nearest(spark.read.parquet(f"{sf_mid}/plane_points.parquet"),
                                      clustering.seed_list(seeds)).agg(F.sum("dist2")).first()[0]
    assert summary.agg(F.sum("sse")).first()[0] <= start


def test_kmeans_resumes_from_saved_rounds(spark, sf_mid, scratch):
    points = spark.read.parquet(f"{sf_mid}/plane_points.parquet")
    seeds = pp.seeds_of(spark.read.parquet(f"{sf_mid}/seed_centroids.parquet"), 2)
    full = clustering.kmeans(points, seeds)
    state = f"{scratch}/state"
    first = clustering.kmeans(points, seeds, max_rounds=2, state_dir=state)
    assert len(first.rounds) == 3
    resumed = clustering.kmeans(points, seeds, max_rounds=6, state_dir=state)
    assert resumed.centroids == full.centroids
    assert resumed.rounds == full.rounds
    again = clustering.kmeans(points, seeds, max_rounds=6, state_dir=state)
    assert again.centroids == full.centroids


def test_empty_seed_set_is_rejected(spark, sf_mid):
    with pytest.raises(ValueError):
        pp.run_kmeans_from_seeds(spark, sf_mid, 99)


@pytest.mark.parametrize("count", [1, 8, 9, 100])
def test_means_of_very_large_coordinates_are_exact(spark, count):
    # Made-up points near the limit of BIGINT, whose plain sum would overflow.
    far = 5 * 10**18
    points = spark.createDataFrame([(far, -far), (far + 1024, -far)], "x long, y long")
    seeds = [(0, float(far), float(-far))] + [(i, float(-i), 0.0) for i in range(1, count)]
    found = [tuple(r) for r in clustering.centroid_update(points, seeds).collect()]
    assert found == [(0, float(far + 512), float(-far), 2)]


def test_rounds_of_other_seeds_are_refused(spark, scratch):
    points = spark.createDataFrame([(0, 0), (10, 10), (11, 10)], "x long, y long")
    first = [(0, 0.0, 0.0), (1, 5.0, 5.0)]
    run = clustering.kmeans(points, first, state_dir=f"{scratch}/state")
    with pytest.raises(ValueError):
        clustering.kmeans(points, [(0, 9.0, 9.0)], state_dir=f"{scratch}/state")
    shorter = clustering.kmeans(points, first, max_rounds=1, state_dir=f"{scratch}/state")
    assert shorter.rounds == run.rounds[:2]
