"""Lloyd's k-means from caller-supplied seeds.

The centroids of a round are a handful of rows, so they travel with the task:
a vectorised NumPy step finds the nearest centroid of each point of an Arrow
batch and returns partial sums, with no join and no shuffle of points.  Only
these sums are moved, and only ``k`` rows reach the driver.

Sums are exact for any BIGINT coordinates and divided once, so results do not depend on how
the points are split.  Ties go to the lowest ``centroid_id``.  A centroid
that attracts no point disappears, so identical seeds merge.

The stop test sorts old and new x values ascending, and y values likewise,
and stops when every new value is within ``tol`` of the old value at the
same rank, or after ``max_rounds`` rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

Centroid = tuple[int, float, float]

# Largest number of point-by-centroid distances held at once per batch.
DISTANCE_BLOCK = 2_000_000
LOW_HALF = 0xFFFFFFFF

ROUND_SCHEMA = T.StructType([
    T.StructField("centroid_id", T.IntegerType()),
    T.StructField("cx", T.DoubleType()),
    T.StructField("cy", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("converged", T.BooleanType()),
    T.StructField("round_size", T.IntegerType()),
])


def _ordered(centroids: list[Centroid]) -> list[Centroid]:
    if not centroids:
        raise ValueError("at least one centroid is needed")
    ordered = sorted(centroids, key=lambda c: c[0])
    ids = [c[0] for c in ordered]
    if len(set(ids)) != len(ids):
        raise ValueError("centroid ids must be unique")
    return ordered


def _arrays(centroids: list[Centroid]):
    ordered = _ordered(centroids)
    return (np.array([c[0] for c in ordered], dtype=np.int32),
            np.array([c[1] for c in ordered], dtype=np.float64),
            np.array([c[2] for c in ordered], dtype=np.float64))


def _nearest_block(x: np.ndarray, y: np.ndarray, cx: np.ndarray, cy: np.ndarray):
    """Position of the nearest centroid (first on ties) and its squared
    distance, for a block of points, in bounded memory."""
    pos = np.empty(len(x), dtype=np.int64)
    best = np.empty(len(x), dtype=np.float64)
    step = max(1, DISTANCE_BLOCK // max(1, len(cx)))
    xf, yf = x.astype(np.float64), y.astype(np.float64)
    for start in range(0, len(x), step):
        dx = xf[start:start + step, None] - cx[None, :]
        dy = yf[start:start + step, None] - cy[None, :]
        d2 = dx * dx + dy * dy
        p = d2.argmin(axis=1)
        pos[start:start + step] = p
        best[start:start + step] = d2[np.arange(len(p)), p]
    return pos, best


def nearest(x: np.ndarray, y: np.ndarray, centroids: list[Centroid]) -> tuple[np.ndarray, np.ndarray]:
    """Position of each point's nearest centroid in order of their ids, and its squared distance."""
    return _nearest_block(x, y, *_arrays(centroids)[1:])


def _assign_batches(centroids: list[Centroid]):
    ids, cx, cy = _arrays(centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf["x"].to_numpy(np.int64)
            y = pdf["y"].to_numpy(np.int64)
            pos, best = _nearest_block(x, y, cx, cy)
            yield pd.DataFrame({"x": x, "y": y, "centroid_id": ids[pos], "cx": cx[pos],
                                "cy": cy[pos], "dist2": best})
    return assign


def _partial_sum_batches(centroid_sets: dict[int, list[Centroid]]):
    """Per task and seed set: exact coordinate sums, counts and squared error per
    nearest centroid (a map-side combine: at most k rows per task)."""
    prepared = {key: _arrays(cs) for key, cs in centroid_sets.items()}

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {key: np.zeros((5, len(ids)), dtype=np.int64) for key, (ids, _, _) in prepared.items()}
        errors = {key: np.zeros(len(ids)) for key, (ids, _, _) in prepared.items()}
        for pdf in batches:
            x = pdf["x"].to_numpy(np.int64)
            y = pdf["y"].to_numpy(np.int64)
            for key, (ids, cx, cy) in prepared.items():
                pos, best = _nearest_block(x, y, cx, cy)
                for total, part in zip(sums[key], (x >> 32, x & LOW_HALF, y >> 32, y & LOW_HALF, 1)):
                    np.add.at(total, pos, part)
                errors[key] += np.bincount(pos, best, minlength=len(ids))
        for key, (ids, _, _) in prepared.items():
            keep = sums[key][-1] > 0
            yield pd.DataFrame({"seed_set": np.full(int(keep.sum()), key, dtype=np.int32), "centroid_id": ids[keep],
                                **dict(zip(("x_high", "x_low", "y_high", "y_low", "n"), sums[key][:, keep])),
                                "sse": errors[key][keep]})
    return partial


PARTIAL_SCHEMA = ("seed_set int, centroid_id int, x_high long, x_low long, y_high long, y_low long, "
                  "n long, sse double")
ASSIGN_SCHEMA = "x long, y long, centroid_id int, cx double, cy double, dist2 double"


def _means(partial: DataFrame, *keys: str) -> DataFrame:
    """Mean point and size per key.

    The upper and lower 32 bits of the coordinates are summed apart, so no sum of
    BIGINT coordinates overflows; the mean is one division of the exact total.
    """
    total = lambda half: F.sum(F.col(half).cast("decimal(20,0)"))
    mean = lambda axis: ((total(f"{axis}_high") * F.lit(2**32) + total(f"{axis}_low"))
                         .cast("decimal(38,0)").cast("double") / F.sum("n").cast("double"))
    return partial.groupBy(*keys).agg(mean("x").alias("cx"), mean("y").alias("cy"), F.sum("n").alias("n"))


def assign_nearest(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Every point row with its nearest centroid and squared distance."""
    return points.select("x", "y").mapInPandas(_assign_batches(centroids), ASSIGN_SCHEMA)


def centroid_update(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """One Lloyd round: per centroid that got points, the mean point and size."""
    partial = points.select("x", "y").mapInPandas(_partial_sum_batches({0: centroids}), PARTIAL_SCHEMA)
    return _means(partial, "centroid_id")


def cluster_sizes(points: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Per centroid that is nearest to any point: number of points and squared error."""
    partial = points.select("x", "y").mapInPandas(_partial_sum_batches({0: centroids}), PARTIAL_SCHEMA)
    return partial.groupBy("centroid_id").agg(F.sum("n").alias("n"), F.sum("sse").alias("sse"))


def moved_at_most(old: list[Centroid], new: list[Centroid], tol: float) -> bool:
    """Rank-wise stop test on independently sorted x and y values."""
    for axis in (1, 2):
        before = sorted(c[axis] for c in old)
        after = sorted(c[axis] for c in new)
        for i in range(len(after)):
            if abs(before[i] - after[i]) > tol:
                return False
    return True


@dataclass
class KMeansRun:
    """Result of a k-means run: final centroids and every round's state."""
    centroids: list[Centroid]
    rounds: list[list[tuple[int, float, float, int | None]]] = field(default_factory=list)

    @property
    def last_round(self) -> int:
        return len(self.rounds) - 1


def seed_list(seeds: DataFrame) -> list[Centroid]:
    """Collect a seed set (one set of starting centres, bounded by k rows)
    as sorted ``(centroid_id, cx, cy)``; empty or repeated ids are rejected."""
    rows = seeds.select("centroid_id", "cx", "cy").collect()
    if not rows:
        raise ValueError("the seed set is empty")
    ids = [r.centroid_id for r in rows]
    if len(set(ids)) != len(ids):
        raise ValueError("seed centroid ids must be unique")
    return sorted((int(r.centroid_id), float(r.cx), float(r.cy)) for r in rows)


def _save_round(spark: SparkSession, state_dir: str, number: int,
                rows: list[tuple[int, float, float, int | None]], converged: bool) -> None:
    data = [(cid, cx, cy, n, converged, len(rows)) for cid, cx, cy, n in rows]
    spark.createDataFrame(data, ROUND_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(f"{state_dir.rstrip('/')}/round={number}")


def _load_rounds(spark: SparkSession, state_dir: str):
    """Complete saved rounds, in order, up to the first incomplete one."""
    try:
        saved = spark.read.parquet(state_dir).collect()
    except AnalysisException:
        return []
    by_round: dict[int, list] = {}
    for r in saved:
        by_round.setdefault(int(r["round"]), []).append(r)
    rounds = []
    for number in range(0, max(by_round, default=-1) + 1):
        rows = by_round.get(number)
        if not rows or len(rows) != rows[0].round_size:
            break
        rounds.append(sorted(rows, key=lambda r: r.centroid_id))
    return rounds


def kmeans(points: DataFrame, seeds: DataFrame | list[Centroid], max_rounds: int = 6,
           tol: float = 0.1, state_dir: str | None = None) -> KMeansRun:
    """Run Lloyd's k-means from ``seeds`` over every row of ``points``.

    With ``state_dir`` (a folder shared by the cluster), the seeds and each
    round's centroids are saved as they are produced, and a later call with
    the same folder resumes after the last complete saved round, giving the
    same result as an uninterrupted run.  A folder with the rounds of other
    seeds is refused.  The points are persisted for the
    duration of the run and released afterwards.
    """
    if max_rounds < 1:
        raise ValueError("max_rounds must be at least 1")
    current = seeds if isinstance(seeds, list) else seed_list(seeds)
    if not current:
        raise ValueError("the seed set is empty")
    spark = points.sparkSession
    history: list[list[tuple[int, float, float, int | None]]] = []
    stopped = False
    if state_dir:
        saved = _load_rounds(spark, state_dir)
        if saved:
            if [(r.centroid_id, r.cx, r.cy) for r in saved[0]] != sorted(current):
                raise ValueError(f"{state_dir} holds the rounds of a run from other seeds")
            # Of the saved rounds, those count that this run would have made.
            history = [[(r.centroid_id, r.cx, r.cy, r.n) for r in saved[0]]]
            for rows in saved[1:max_rounds + 1]:
                if stopped:
                    break
                history.append([(r.centroid_id, r.cx, r.cy, r.n) for r in rows])
                before, current = current, [(r.centroid_id, r.cx, r.cy) for r in rows]
                stopped = moved_at_most(before, current, tol)
        else:
            history = [[(c[0], c[1], c[2], None) for c in current]]
            _save_round(spark, state_dir, 0, history[0], False)
    else:
        history = [[(c[0], c[1], c[2], None) for c in current]]

    cached = points.select("x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while not stopped and len(history) - 1 < max_rounds:
            rows = sorted((int(r.centroid_id), float(r.cx), float(r.cy), int(r.n))
                          for r in centroid_update(cached, current).collect())
            new = [(c[0], c[1], c[2]) for c in rows]
            stopped = moved_at_most(current, new, tol)
            history.append(rows)
            if state_dir:
                _save_round(spark, state_dir, len(history) - 1, rows, stopped)
            current = new
    finally:
        cached.unpersist()
    return KMeansRun(centroids=current, rounds=history)


def kmeans_many(points: DataFrame, seed_sets: dict[int, list[Centroid]], max_rounds: int = 6,
                tol: float = 0.1) -> dict[int, list[Centroid]]:
    """Independent k-means runs, one per seed set, sharing each pass over
    the points: every round finds the nearest centroid of each still running
    set in one vectorised step per batch and aggregates the partial sums by
    ``(seed_set, centroid_id)`` at once."""
    for key, seeds in seed_sets.items():
        if not seeds:
            raise ValueError(f"seed set {key} is empty")
    current = {key: sorted(seeds) for key, seeds in seed_sets.items()}
    running = set(current)
    rounds = 0
    cached = points.select("x", "y").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while running and rounds < max_rounds:
            rounds += 1
            partial = cached.mapInPandas(
                _partial_sum_batches({key: current[key] for key in sorted(running)}),
                PARTIAL_SCHEMA)
            result = _means(partial, "seed_set", "centroid_id").collect()
            new: dict[int, list[Centroid]] = {key: [] for key in running}
            for r in result:
                new[int(r.seed_set)].append((int(r.centroid_id), float(r.cx), float(r.cy)))
            for key in sorted(running):
                moved = sorted(new[key])
                done = moved_at_most(current[key], moved, tol)
                current[key] = moved
                if done:
                    running.discard(key)
    finally:
        cached.unpersist()
    return current
