"""Point mining jobs: duplicates, grid counts, radius queries, outliers and
k-means, over the point table or over points delivered as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerpoint.operators import clustering, density, outlines, rectangles, seeding, spatial
from ledgerpoint.plans import landing_reports
from ledgerpoint.schemas import CENTROIDS
from ledgerpoint.session import scratch_path
from ledgerpoint.sources import tables
from ledgerpoint.sources.centroid_files import read_centroid_file, write_centroid_file

HISTORY_SCHEMA = T.StructType([
    T.StructField("round", T.IntegerType()),
    T.StructField("centroid_id", T.IntegerType()),
    T.StructField("cx", T.DoubleType()),
    T.StructField("cy", T.DoubleType()),
    T.StructField("n", T.LongType()),
])

def seeds_of(seed_centroids: DataFrame, seed_set: int) -> DataFrame:
    """The starting centres of one seed set."""
    return seed_centroids.where(F.col("seed_set") == seed_set) \
        .select("centroid_id", "cx", "cy")


def centroid_frame(spark: SparkSession, centroids: list[clustering.Centroid]) -> DataFrame:
    return spark.createDataFrame([(int(c), float(x), float(y)) for c, x, y in centroids],
                                 CENTROIDS)


def kmeans_from_seeds(points: DataFrame, seeds: DataFrame, max_rounds: int = 6,
                      tol: float = 0.1, state_dir: str | None = None) -> DataFrame:
    """Final centroids of a k-means run (``centroid_id, cx, cy``)."""
    run = clustering.kmeans(points, seeds, max_rounds, tol, state_dir)
    return centroid_frame(points.sparkSession, run.centroids)


def kmeans_round_history(points: DataFrame, seeds: DataFrame, max_rounds: int = 6,
                         tol: float = 0.1, state_dir: str | None = None) -> DataFrame:
    """Centroids and cluster sizes after every round; round 0 holds the seeds."""
    run = clustering.kmeans(points, seeds, max_rounds, tol, state_dir)
    rows = [(number, int(c), float(x), float(y), None if n is None else int(n))
            for number, state in enumerate(run.rounds) for c, x, y, n in state]
    return points.sparkSession.createDataFrame(rows, HISTORY_SCHEMA)


def kmeans_single_round(points: DataFrame, seeds: DataFrame) -> DataFrame:
    """One round from the seeds: new positions and cluster sizes."""
    return clustering.centroid_update(points, clustering.seed_list(seeds))


def assign_nearest_centroid(points: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every point with its nearest seed and the squared distance to it."""
    return clustering.assign_nearest(points, clustering.seed_list(seeds))


def kmeans_cluster_summary(points: DataFrame, seeds: DataFrame, max_rounds: int = 6,
                           tol: float = 0.1) -> DataFrame:
    """Final centroids with cluster sizes and within-cluster squared error.

    The final assignment is one more pass over the points; the per-centroid
    result (at most k rows) is completed with the centroids that got none.
    """
    run = clustering.kmeans(points, seeds, max_rounds, tol)
    per_centroid = clustering.cluster_sizes(points, run.centroids)
    finals = centroid_frame(points.sparkSession, run.centroids)
    return finals.join(per_centroid, "centroid_id", "left").select(
        "centroid_id", "cx", "cy",
        F.coalesce("n", F.lit(0).cast("long")).alias("n"),
        F.coalesce("sse", F.lit(0.0)).alias("sse"))


def kmeans_cluster_outlines(points: DataFrame, seeds: DataFrame, max_rounds: int = 6,
                            tol: float = 0.1) -> DataFrame:
    """Corners of the smallest convex polygon around each final cluster."""
    run = clustering.kmeans(points, seeds, max_rounds, tol)
    assigned = clustering.assign_nearest(points, run.centroids)
    return outlines.group_outlines(assigned, "centroid_id")


def kmeans_all_seed_sets(points: DataFrame, seed_centroids: DataFrame, max_rounds: int = 6,
                         tol: float = 0.1) -> DataFrame:
    """k-means from every seed set, run side by side over shared passes."""
    sets: dict[int, list[clustering.Centroid]] = {}
    for r in seed_centroids.select("seed_set", "centroid_id", "cx", "cy").collect():
        sets.setdefault(int(r.seed_set), []).append(
            (int(r.centroid_id), float(r.cx), float(r.cy)))
    finals = clustering.kmeans_many(points, sets, max_rounds, tol)
    rows = [(key, c, x, y) for key, cs in sorted(finals.items()) for c, x, y in cs]
    return points.sparkSession.createDataFrame(
        rows, "seed_set int, centroid_id int, cx double, cy double")


def centroid_file_roundtrip(seeds: DataFrame, path: str) -> DataFrame:
    """Write the seeds as a centroid file at ``path`` and read it back."""
    write_centroid_file(seeds, path)
    return read_centroid_file(seeds.sparkSession, path)


# --------------------------------------------------------------------------
# Runners over a data folder
# --------------------------------------------------------------------------

def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.plane_points(spark, data_dir)


def _seeds(spark: SparkSession, data_dir: str, seed_set: int) -> DataFrame:
    return seeds_of(tables.seed_centroids(spark, data_dir), seed_set)


def run_duplicate_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.duplicate_points(_points(spark, data_dir))


def run_grid_cell_counts(spark: SparkSession, data_dir: str, side: int = 100) -> DataFrame:
    return spatial.grid_cell_counts(_points(spark, data_dir), side)


def run_neighbor_counts(spark: SparkSession, data_dir: str, r: int = 25) -> DataFrame:
    return spatial.neighbor_counts(_points(spark, data_dir), r)


def run_radius_pairs(spark: SparkSession, data_dir: str, r: int = 10) -> DataFrame:
    return spatial.radius_pairs(_points(spark, data_dir), r)


def run_distance_outliers(spark: SparkSession, data_dir: str, r: int = 25,
                          k: int = 3) -> DataFrame:
    return spatial.distance_outliers(_points(spark, data_dir), r, k)


def run_outlier_count_by_radius(spark: SparkSession, data_dir: str,
                                radii: tuple[int, ...] = (5, 10, 25, 50),
                                k: int = 3) -> DataFrame:
    return spatial.outlier_count_by_radius(_points(spark, data_dir), list(radii), k)


def run_outlier_scores(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return density.outlier_scores(_points(spark, data_dir), k)


def run_density_clusters(spark: SparkSession, data_dir: str, r: int = 50, k: int = 10) -> DataFrame:
    return density.density_clusters(_points(spark, data_dir), r, k)


def run_rectangle_point_counts(spark: SparkSession, data_dir: str, seed_set: int = 3) -> DataFrame:
    """Points in each rectangle that two centres of a seed set span."""
    spans = rectangles.rectangles_between(_seeds(spark, data_dir, seed_set))
    return rectangles.points_in_rectangles(_points(spark, data_dir), spans)


def run_assign_nearest_centroid(spark: SparkSession, data_dir: str,
                                seed_set: int = 2) -> DataFrame:
    return assign_nearest_centroid(_points(spark, data_dir), _seeds(spark, data_dir, seed_set))


def run_kmeans_single_round(spark: SparkSession, data_dir: str, seed_set: int = 1) -> DataFrame:
    return kmeans_single_round(_points(spark, data_dir), _seeds(spark, data_dir, seed_set))


def run_kmeans_from_seeds(spark: SparkSession, data_dir: str, seed_set: int = 1) -> DataFrame:
    return kmeans_from_seeds(_points(spark, data_dir), _seeds(spark, data_dir, seed_set))


def run_kmeans_round_history(spark: SparkSession, data_dir: str,
                             seed_set: int = 1) -> DataFrame:
    return kmeans_round_history(_points(spark, data_dir), _seeds(spark, data_dir, seed_set))


def run_kmeans_cluster_summary(spark: SparkSession, data_dir: str,
                               seed_set: int = 1) -> DataFrame:
    return kmeans_cluster_summary(_points(spark, data_dir), _seeds(spark, data_dir, seed_set))


def run_kmeans_cluster_outlines(spark: SparkSession, data_dir: str, seed_set: int = 1) -> DataFrame:
    return kmeans_cluster_outlines(_points(spark, data_dir), _seeds(spark, data_dir, seed_set))


def run_kmeans_seeds_from_points(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 1) -> DataFrame:
    """Seeds as read back from the centroid file that a k-means job starts from."""
    seeds = seeding.seeds_from_points(_points(spark, data_dir), k, seed)
    return centroid_file_roundtrip(seeds, scratch_path(spark, "seeds"))


def run_kmeans_all_seed_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return kmeans_all_seed_sets(_points(spark, data_dir), tables.seed_centroids(spark, data_dir))


def run_kmeans_from_files(spark: SparkSession, data_dir: str, seed_set: int = 1) -> DataFrame:
    points = landing_reports.checked_points(tables.landing_lines(spark, data_dir))
    return kmeans_from_seeds(points, _seeds(spark, data_dir, seed_set))


def run_distance_outliers_from_files(spark: SparkSession, data_dir: str, r: int = 25,
                                     k: int = 3) -> DataFrame:
    points = landing_reports.checked_points(tables.landing_lines(spark, data_dir))
    return spatial.distance_outliers(points, r, k)


def run_centroid_file_roundtrip(spark: SparkSession, data_dir: str, seed_set: int = 2) -> DataFrame:
    """Round trip through a fresh folder under the shared checkpoint root."""
    path = scratch_path(spark, "centroids")
    return centroid_file_roundtrip(_seeds(spark, data_dir, seed_set), path)
