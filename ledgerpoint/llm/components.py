"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerpoint.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two id columns, ``a`` and ``b``.  Returns ``node`` and
    ``component``.  Every round hangs each node's larger neighbours, then its
    smaller ones, on the smallest node it knows, so paths shorten by a constant
    factor and a component ends as one star.  Each round is two grouped minima
    and two joins on node ids; a node with very many edges is combined before
    the shuffle, and adaptive execution splits its side of the join.
    """
    stars = saved(edges.where("a != b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "edges")
    state = _fingerprint(stars)
    while True:
        stars = saved(_small_star(_large_star(stars)), "edges")
        now = _fingerprint(stars)
        if now == state:
            break
        state = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("a"), F.least("node", "least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = (edges.join(least, "a").where("b != least")
             .select(F.col("b").alias("a"), F.col("least").alias("b")))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges; differs, but for hash collisions, for others."""
    digest = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(digest)).first())
