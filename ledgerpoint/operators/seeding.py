"""Starting centres for k-means, drawn from the points themselves.

A few rounds each add many candidates at once: a row is drawn the likelier, the farther it
lies from the candidates so far (after Bahmani et al., "Scalable K-Means++", VLDB 2012).
The candidates, weighted by the rows nearest to them, are then reduced to ``k``.

Draws compare one random number per distinct point, which depends on the seed and the
point alone.  No sum of distances is needed, so a result doesn't depend on how rows are
ordered or split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerpoint.operators import clustering, spatial
from ledgerpoint.schemas import CENTROIDS

ROUNDS = 4
# Ways in which the candidates are reduced; the one with the least squared error is kept.
TRIES = 16


def seeds_from_points(points: DataFrame, k: int, seed: int) -> DataFrame:
    """``k`` different points as ``centroid_id`` (from 0, by ``x`` and ``y``), ``cx`` and ``cy``.

    With at most ``k`` distinct points, each is returned once.  Points without a
    coordinate are ignored.  The driver holds about ``8 * k`` candidates.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    weighted = spatial.weighted_points(points.where("x IS NOT NULL AND y IS NOT NULL")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = _draw(weighted.withColumn("dist2", F.lit(1.0)), 1, seed, 0)
        for number in range(1, ROUNDS + 1):
            if not found:
                break
            far = weighted.mapInPandas(_distance_batches(_as_centroids(found)), "x long, y long, copies long, dist2 double")
            found += _draw(far.where("dist2 > 0"), 2 * k, seed, number)
        if len(found) > k:
            sizes = weighted.mapInPandas(_weight_batches(_as_centroids(found)), "centroid_id int, n long")
            weights = np.zeros(len(found))
            for row in sizes.groupBy("centroid_id").agg(F.sum("n").alias("n")).collect():
                weights[row.centroid_id] = row.n
            found = [found[i] for i in _reduce(np.array(found, dtype=np.float64), weights, k, seed)]
    finally:
        weighted.unpersist()
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(sorted(found))]
    return points.sparkSession.createDataFrame(rows, CENTROIDS)


def _as_centroids(found: list[tuple[int, int]]) -> list[clustering.Centroid]:
    return [(i, float(x), float(y)) for i, (x, y) in enumerate(found)]


def _draw(weighted: DataFrame, count: int, seed: int, number: int) -> list[tuple[int, int]]:
    """Points drawn without repeats, in proportion to ``copies * dist2``.

    Each point waits for an exponentially distributed time at that rate; the first ones are drawn.
    """
    steps = 2**52
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.lit(number), "x", "y"), F.lit(steps)) + 0.5) / steps
    wait = -F.log(uniform) / (F.col("copies") * F.col("dist2"))
    return [(row.x, row.y) for row in weighted.select("x", "y", wait.alias("wait")).orderBy("wait", "x", "y").limit(count).collect()]


def _distance_batches(centroids: list[clustering.Centroid]):
    def distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(dist2=clustering.nearest(pdf["x"].to_numpy(), pdf["y"].to_numpy(), centroids)[1])
    return distances


def _weight_batches(centroids: list[clustering.Centroid]):
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            position, _ = clustering.nearest(pdf["x"].to_numpy(), pdf["y"].to_numpy(), centroids)
            rows = pdf["copies"].groupby(position).sum()
            yield pd.DataFrame({"centroid_id": rows.index.astype(np.int32), "n": rows.to_numpy()})
    return weigh


def _reduce(candidates: np.ndarray, weights: np.ndarray, k: int, seed: int) -> list[int]:
    """Positions of ``k`` candidates, drawn one by one by weight and squared distance."""
    apart = ((candidates[:, None, :] - candidates[None, :, :]) ** 2).sum(axis=2)
    best, least = [], np.inf
    for attempt in range(TRIES):
        waits = np.random.default_rng([abs(seed), attempt]).exponential(size=(k, len(candidates)))
        chosen, nearest = [], np.ones(len(candidates))
        for wait in waits:
            rate = weights * nearest
            order = np.where(rate > 0, wait / np.where(rate > 0, rate, 1), np.inf)
            order[chosen] = np.nan
            chosen.append(int(np.nanargmin(order)))
            nearest = apart[chosen].min(axis=0)
        error = float((weights * nearest).sum())
        if error < least or not best:
            best, least = chosen, error
    return best
