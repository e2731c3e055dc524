"""Reading the Parquet tables of a data folder.

Each table is one Parquet file (or folder) named ``<table>.parquet`` inside
the folder the caller passes.  Reads are lazy, so projections and filters
written downstream reach the Parquet scan (column pruning, pushed filters).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path of a table for a file stream, whether it is one file or a folder of part files.

    A file stream refuses the plain path of a single file, but takes a pattern
    that matches nothing else.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is none; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchases")


def purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "purchase_counts")


def plane_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plane_points")


def seed_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seed_centroids")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")
