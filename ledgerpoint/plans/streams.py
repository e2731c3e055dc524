"""Streaming jobs run to completion over a data folder.

Each runner streams one table of the folder through the streaming job with
an ``availableNow`` trigger, keeping its checkpoint and output in a fresh
folder under the shared checkpoint root, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerpoint.session import scratch_path
from ledgerpoint.sources import tables
from ledgerpoint.streaming import landing as landing_stream
from ledgerpoint.streaming import outliers, profile


def run_streaming_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "profile-stream")
    purchases = profile.purchase_stream(spark, tables.stream_path(data_dir, "purchases"))
    query = profile.start_profile_stream(purchases, tables.shoppers(spark, data_dir),
                                         f"{root}/table", f"{root}/checkpoint")
    query.awaitTermination()
    return profile.read_profile_table(spark, f"{root}/table")


def run_streaming_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_path(spark, "landing-stream")
    lines = landing_stream.landing_stream(spark, tables.stream_path(data_dir, "landing_lines"))
    query = landing_stream.start_landing_ingest(lines, f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return landing_stream.ingest_status(spark, f"{root}/out")


def run_streaming_distance_outliers(spark: SparkSession, data_dir: str, r: int = 25, k: int = 3) -> DataFrame:
    root = scratch_path(spark, "outlier-stream")
    points = outliers.point_stream(spark, tables.stream_path(data_dir, "plane_points"))
    outliers.start_outlier_stream(points, r, k, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return outliers.read_outlier_table(spark, f"{root}/table")
