"""Centroid side files: one ``cx,cy`` line per centroid, in id order.

A centroid's id is its line's position from 0, so a saved list can seed a
later k-means run exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpoint.functions import text as tx
from ledgerpoint.sources.text_files import read_lines, write_single_file_lines


def write_centroid_file(centroids: DataFrame, path: str) -> None:
    """Write ``cx,cy`` lines ordered by ``centroid_id``."""
    lines = centroids.select("centroid_id", F.concat_ws(
        ",", F.col("cx").cast("string"), F.col("cy").cast("string")).alias("line"))
    write_single_file_lines(lines, path, ["centroid_id"])


def read_centroid_file(spark: SparkSession, path: str) -> DataFrame:
    """Read ``cx,cy`` lines back; ``centroid_id`` is the line position from 0."""
    lines = read_lines(spark, path, "part-*")
    fields = tx.split_fields(F.col("line"))
    return lines.select(
        (F.col("line_no") - 1).cast("int").alias("centroid_id"),
        tx.field(fields, 0).try_cast("double").alias("cx"),
        tx.field(fields, 1).try_cast("double").alias("cy"))
