"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerpoint.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge to another one.

    ``edges`` has two columns of one orderable type, ``a`` and ``b``.  Returns ``node``
    and ``component``.  A round hangs each node's larger neighbours, and then its smaller
    ones, on the smallest node it knows, until every component is a star.  Edges are
    combined per node before they are shuffled, so a node may have very many.
    """
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars, before = stored(pairs, "edges"), None
    while before != (before := _digest(stars)):
        stars = stored(_small_star(_large_star(stars)), "edges")
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _large_star(edges: DataFrame) -> DataFrame:
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("node"), F.col("a").alias("other"))))
    both = edges.select(ends.alias("end")).select("end.node", "end.other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.where("other > node").join(least, "node")
            .select(F.col("other").alias("a"), F.least("node", "least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
