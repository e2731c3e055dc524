"""Counts of the points inside many rectangles, read off one summed-area table.

The edges of all rectangles cut the plane into cells.  Each task counts its points per
cell, so only cell counts are shuffled.  Running sums along both axes then give, for every
crossing of two edges, the number of points to its lower left, and four such numbers make up
the count of any rectangle.  The points are read once, however many rectangles there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EDGES = ("x_low", "x_high", "y_low", "y_high")


def points_in_rectangles(points: DataFrame, rectangles: DataFrame) -> DataFrame:
    """Each distinct row of ``rectangles`` with ``points``, the rows of ``points`` inside it.

    The BIGINT columns ``x_low``, ``x_high``, ``y_low`` and ``y_high`` belong to the rectangle and
    are not returned; its other columns are, and must tell the rectangles apart.  Copies of a point
    each count, points with a NULL coordinate don't.  A rectangle whose low edge lies above its high
    edge, or that has a NULL edge, holds nothing.

    The table has a cell for each pair of an x and a y edge, and the distinct edges travel with
    the tasks.  Both fit thousands of rectangles, not millions.
    """
    spark = points.sparkSession
    # A point is inside if it lies up to the high edge, but not up to the number before the low one.
    before = {axis: F.try_subtract(F.col(f"{axis}_low"), F.lit(1).cast("long")) for axis in "xy"}
    xs, ys = (_distinct(rectangles, before[axis], F.col(f"{axis}_high")) for axis in "xy")
    names = [name for name in rectangles.columns if name not in EDGES]
    if not len(xs) or not len(ys):
        return rectangles.select(*names, F.lit(0).cast("long").alias("points")).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = np.searchsorted(xs, batch.column("x").to_numpy())
            row = np.searchsorted(ys, batch.column("y").to_numpy())
            inside = (column < len(xs)) & (row < len(ys))
            cells, held = np.unique(column[inside] * len(ys) + row[inside], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(held, pa.int64())], ["cell", "held"])

    held = (points.where("x IS NOT NULL AND y IS NOT NULL").select(F.col("x").cast("long"), F.col("y").cast("long"))
            .mapInArrow(count, "cell long, held long").groupBy("cell").agg(F.sum("held").alias("held")))
    edges = [spark.createDataFrame([(i, int(edge)) for i, edge in enumerate(values)], f"{at} long, {name} long")
             for values, at, name in ((xs, "column", "x_edge"), (ys, "row", "y_edge"))]
    up, right = Window.partitionBy("column").orderBy("row"), Window.partitionBy("row").orderBy("column")
    corners = (spark.range(len(xs) * len(ys)).withColumnRenamed("id", "cell").join(held, "cell", "left")
               .withColumn("column", F.floor(F.col("cell") / len(ys))).withColumn("row", F.col("cell") % len(ys))
               .withColumn("below", F.sum(F.coalesce("held", F.lit(0))).over(up))
               .withColumn("below", F.sum("below").over(right))
               .join(edges[0], "column").join(edges[1], "row").select("x_edge", "y_edge", "below"))

    corner = lambda x, y, sign: F.struct(x.alias("x"), y.alias("y"), F.lit(sign).alias("sign"))
    high = {axis: F.col(f"{axis}_high") for axis in "xy"}
    wanted = rectangles.distinct().withColumn("corner", F.explode(F.array(
        corner(high["x"], high["y"], 1), corner(before["x"], high["y"], -1),
        corner(high["x"], before["y"], -1), corner(before["x"], before["y"], 1))))
    proper = (F.col("x_low") <= F.col("x_high")) & (F.col("y_low") <= F.col("y_high"))
    part = F.when(proper, F.col("corner.sign") * F.coalesce("below", F.lit(0)))
    return (wanted.join(corners, (F.col("corner.x") == F.col("x_edge")) & (F.col("corner.y") == F.col("y_edge")), "left")
            .groupBy(*names).agg(F.coalesce(F.sum(part), F.lit(0)).cast("long").alias("points")))


def _distinct(rectangles: DataFrame, *edges: Column) -> np.ndarray:
    """Sorted values of some edges."""
    found = rectangles.select(F.explode(F.array(*edges)).alias("edge")).where("edge IS NOT NULL").distinct()
    return np.sort(np.array([row.edge for row in found.collect()], dtype=np.int64))


def rectangles_between(corners: DataFrame) -> DataFrame:
    """A rectangle for every two rows of ``corners`` (``centroid_id``, ``cx``, ``cy``) that are its opposite corners.

    Returns ``a_id``, ``b_id`` (the greater id) and the four edges.  Edges between whole numbers move
    inwards to the next one, which changes nothing for points with whole coordinates.
    """
    a = corners.select(F.col("centroid_id").alias("a_id"), F.col("cx").alias("ax"), F.col("cy").alias("ay"))
    b = corners.select(F.col("centroid_id").alias("b_id"), F.col("cx").alias("bx"), F.col("cy").alias("by"))
    return a.join(b, F.col("a_id") < F.col("b_id")).select(
        "a_id", "b_id", F.ceil(F.least("ax", "bx")).alias("x_low"), F.floor(F.greatest("ax", "bx")).alias("x_high"),
        F.ceil(F.least("ay", "by")).alias("y_low"), F.floor(F.greatest("ay", "by")).alias("y_high"))
