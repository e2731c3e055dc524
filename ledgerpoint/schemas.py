"""Typed schemas of the tables the jobs read and write.

Money is ``DECIMAL(12, 2)`` in every input so that sums are exact; ids,
coordinates and counts are ``BIGINT``; ages, country codes and item counts
are ``INT``.  Centroids are ``DOUBLE`` because they are means.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

SHOPPERS = T.StructType([
    T.StructField("cust_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("country_code", T.IntegerType()),
    T.StructField("salary", MONEY),
])

PURCHASES = T.StructType([
    T.StructField("trans_id", T.LongType()),
    T.StructField("cust_id", T.LongType()),
    T.StructField("total", MONEY),
    T.StructField("num_items", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

PURCHASE_COUNTS = T.StructType([
    T.StructField("cust_id", T.LongType()),
    T.StructField("num_trans", T.IntegerType()),
])

POINTS = T.StructType([
    T.StructField("x", T.LongType()),
    T.StructField("y", T.LongType()),
])

CENTROIDS = T.StructType([
    T.StructField("centroid_id", T.IntegerType()),
    T.StructField("cx", T.DoubleType()),
    T.StructField("cy", T.DoubleType()),
])

SEED_CENTROIDS = T.StructType([
    T.StructField("seed_set", T.IntegerType()),
    T.StructField("centroid_id", T.IntegerType()),
    T.StructField("cx", T.DoubleType()),
    T.StructField("cy", T.DoubleType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
