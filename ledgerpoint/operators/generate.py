"""Seeded, distributed synthetic tables.

Every value is a hash of ``(seed, column tag, row key)`` (see
``functions.hashing``), so a table is identical however Spark splits the
work, and a retried task rewrites exactly the rows it lost.

Transactions are numbered 1..N without gaps by a two-level prefix sum:
customers are ordered by a hash, whose leading bits name a bucket.  A window numbers
the customers inside each bucket (buckets are balanced by the hash), and a
table with one row per bucket gives each bucket its offset.  The numbers follow the
hash alone, so they don't depend on how many buckets there are.  No window ever
runs over the whole table.  A customer asking for many transactions is cut
into fixed-size chunks that are spread over tasks before rows are produced,
so a customer holding a third of all transactions does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpoint.functions.hashing import random_letters, uniform_int
from ledgerpoint.functions.text import as_text

# Transactions produced from one chunk of a customer's count.
DEFAULT_CHUNK = 50_000


def generate_customers(spark: SparkSession, n: int = 50_000, seed: int = 0) -> DataFrame:
    """Customers 1..n with uniform name (10-20 letters), age 10-70, gender,
    country 1-10 and whole-number salary 100-10,000."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "cust_id")
    key = F.col("cust_id")
    return ids.select(
        "cust_id",
        random_letters(seed, "name", 10, 20, key).alias("name"),
        uniform_int(seed, "age", 10, 70, key).cast("int").alias("age"),
        F.when(uniform_int(seed, "gender", 0, 1, key) == 0, F.lit("male"))
        .otherwise(F.lit("female")).alias("gender"),
        uniform_int(seed, "country", 1, 10, key).cast("int").alias("country_code"),
        uniform_int(seed, "salary", 100, 10_000, key).cast("decimal(12,2)").alias("salary"))


def generate_points(spark: SparkSession, n: int = 11_000_000, seed: int = 0,
                    lo: int = 0, hi: int = 10_000) -> DataFrame:
    """``n`` integer points uniform on ``[lo, hi]^2``."""
    key = F.col("id")
    return spark.range(n).select(uniform_int(seed, "x", lo, hi, key).alias("x"),
                                 uniform_int(seed, "y", lo, hi, key).alias("y"))


def generate_centroids(spark: SparkSession, k: int | None = None, seed: int = 0,
                       lo: int = 0, hi: int = 10_000) -> DataFrame:
    """``k`` starting centres (10-100 drawn from the seed when not given),
    uniform on the same square as the points, as doubles."""
    if k is None:
        k = int(spark.range(1).select(uniform_int(seed, "k", 10, 100, F.lit(0))).first()[0])
    key = F.col("id")
    return spark.range(k).select(
        F.col("id").cast("int").alias("centroid_id"),
        uniform_int(seed, "cx", lo, hi, key).cast("double").alias("cx"),
        uniform_int(seed, "cy", lo, hi, key).cast("double").alias("cy"))


def transaction_id_ranges(counts: DataFrame, buckets: int | None = None) -> DataFrame:
    """Per customer with a positive total count: ``cust_id, n, first_id``.

    Repeated customer rows add up their positive counts; NULL, zero and
    negative counts make nothing.  Ids run from 1 to the grand total.  ``buckets``
    is rounded up to a power of two; by default there are four per shuffle partition.
    """
    buckets = buckets or 4 * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (buckets - 1).bit_length())
    positive = counts.where(F.col("num_trans") > 0) \
        .groupBy("cust_id").agg(F.sum("num_trans").cast("long").alias("n"))
    bucketed = positive.withColumn("_h", F.xxhash64("cust_id")).withColumn("_b", F.shiftright("_h", 64 - bits))
    in_bucket = Window.partitionBy("_b").orderBy("_h", "cust_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = bucketed.withColumn("_before", F.sum("n").over(in_bucket) - F.col("n"))
    totals = bucketed.groupBy("_b").agg(F.sum("n").alias("_bn"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_b", F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_off"))
    return numbered.join(F.broadcast(offsets), "_b").select(
        "cust_id", "n", (F.col("_off") + F.col("_before") + 1).alias("first_id"))


def generate_transactions(counts: DataFrame, seed: int = 0, buckets: int | None = None,
                          chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Expand ``(cust_id, num_trans)`` into that many transactions per customer.

    Per row: total a whole number 10-1,000, num_items 1-10 and a description
    of 20-50 letters, all drawn from ``(seed, trans_id)``.
    """
    ranges = transaction_id_ranges(counts, buckets)
    chunks = ranges.withColumn("_c", F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col("n") - 1) / chunk).cast("long"))))
    chunks = chunks.select(
        "cust_id",
        (F.col("first_id") + F.col("_c") * chunk).alias("_start"),
        F.least(F.lit(chunk).cast("long"), F.col("n") - F.col("_c") * chunk).alias("_len"),
        "_c")
    spread = chunks.repartition("cust_id", "_c")
    rows = spread.select("cust_id", F.explode(F.sequence(
        F.col("_start"), F.col("_start") + F.col("_len") - 1)).alias("trans_id"))
    key = F.col("trans_id")
    return rows.select(
        "trans_id", "cust_id",
        uniform_int(seed, "total", 10, 1000, key).cast("decimal(12,2)").alias("total"),
        uniform_int(seed, "items", 1, 10, key).cast("int").alias("num_items"),
        random_letters(seed, "description", 20, 50, key).alias("description"))


def transaction_lines(transactions: DataFrame, *kept: Column) -> DataFrame:
    """Headerless ``%09d,%05d,%.2f,num_items,description`` lines, after the columns to be ``kept``."""
    return transactions.select(*kept, F.concat_ws(
        ",",
        F.format_string("%09d", F.col("trans_id")),
        F.format_string("%05d", F.col("cust_id")),
        as_text(F.col("total")),
        as_text(F.col("num_items")),
        F.coalesce(F.col("description"), F.lit(""))).alias("line"))


def customer_lines(customers: DataFrame) -> DataFrame:
    """Headerless ``%05d,name,age,gender,country_code,%.2f`` lines."""
    return customers.select(F.concat_ws(
        ",",
        F.format_string("%05d", F.col("cust_id")),
        F.coalesce(F.col("name"), F.lit("")), as_text(F.col("age")),
        F.coalesce(F.col("gender"), F.lit("")), as_text(F.col("country_code")),
        as_text(F.col("salary").cast("decimal(12,2)"))).alias("line"))

