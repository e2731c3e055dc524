"""Intermediate results kept as Parquet in the cluster's shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerpoint.session import scratch_path


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once and return it as read back.

    Later steps then read a finished table: its work is not repeated, and the
    loss of an executor costs no more than the tasks that ran on it.  The files
    stay in the scratch folder, since the caller's result may still read them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
