"""Customer profile kept current while purchases arrive as a stream.

Design:

* Purchases are aggregated per ``cust_id`` by a Structured Streaming
  aggregation in ``update`` mode; the running count, sum and minimum live in
  the state store under the checkpoint, so a restart resumes exactly where
  the last committed micro-batch ended, without loss or double counting.
* Each micro-batch emits only the customers whose measures changed.
  ``foreachBatch`` joins them to the static shoppers and writes them to
  ``<table>/changes/after=<m>/batch_id=<n>``, where ``m`` is the last batch that
  the base holds.  A replayed batch overwrites its own folder, which makes
  the sink idempotent.
* Every ``fold_every`` batches, the base and the changes since are written as a
  new base, ``<table>/base/through=<n>``.  It counts only once a row in
  ``<table>/folded`` names it, so a run that stops midway leaves the old base in
  force.  Old folders are never read again and may be removed.
* Reading the table takes, per ``cust_id``, the row of the latest batch among the
  base and fewer than ``fold_every`` folders of changes.

The state holds one small row per customer and never grows with the
number of purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerpoint.plans.reports import ZERO_SUM
from ledgerpoint.schemas import PURCHASES
from ledgerpoint.sources.tables import read_if_there

PROFILE_COLUMNS = ["cust_id", "name", "salary", "num_trans", "total_sum", "min_items"]

# Number of the base before the first micro-batch, which is batch 0.
BEFORE_ALL = -1


def purchase_stream(spark: SparkSession, folder: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Purchases arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(PURCHASES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _profile_rows(measures: DataFrame, shoppers: DataFrame) -> DataFrame:
    joined = measures.join(shoppers.select("cust_id", "name", "salary"), "cust_id", "left")
    return joined.select(
        "cust_id", "name", "salary",
        F.col("num_trans").cast("long").alias("num_trans"),
        F.coalesce("total_sum", F.lit(ZERO_SUM).cast("decimal(22,2)")).alias("total_sum"),
        F.coalesce("min_items", F.lit(0)).alias("min_items"))


def write_base(shoppers: DataFrame, table_dir: str) -> None:
    """Every shopper with zero measures: the table before any purchase."""
    _set_base(shoppers.select(
        "cust_id", "name", "salary", F.lit(0).cast("long").alias("num_trans"),
        F.lit(ZERO_SUM).cast("decimal(22,2)").alias("total_sum"),
        F.lit(0).alias("min_items")), table_dir, BEFORE_ALL)


def _set_base(rows: DataFrame, table_dir: str, through: int) -> None:
    """Write a base that holds all batches up to ``through``, then put it in force."""
    rows.write.mode("overwrite").parquet(f"{table_dir}/base/through={through}")
    rows.sparkSession.range(1).select(F.lit(through).cast("long").alias("last_batch")).coalesce(1) \
        .write.mode("overwrite").parquet(f"{table_dir}/folded/through={through}")


def _last_folded(spark: SparkSession, table_dir: str) -> int | None:
    """The last batch that the base in force holds, or None without a base."""
    folded = read_if_there(spark, f"{table_dir}/folded")
    return None if folded is None else folded.agg(F.max("last_batch")).first()[0]


def start_profile_stream(purchases: DataFrame, shoppers: DataFrame, table_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         fold_every: int = 50) -> StreamingQuery:
    """Start the streaming profile job writing to ``table_dir``.

    ``purchases`` is a streaming DataFrame; ``shoppers`` a static one.  After
    ``fold_every`` batches the changes are folded into a new base.
    """
    spark = purchases.sparkSession
    if _last_folded(spark, table_dir) is None:
        write_base(shoppers, table_dir)

    measures = purchases.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("num_trans"),
        F.sum("total").alias("total_sum"),
        F.min("num_items").alias("min_items"))

    def upsert(changed: DataFrame, batch_id: int) -> None:
        session = changed.sparkSession
        folded = _last_folded(session, table_dir)
        if batch_id <= folded:
            return  # replayed after the base already took it in
        _profile_rows(changed, shoppers).write.mode("overwrite") \
            .parquet(f"{table_dir}/changes/after={folded}/batch_id={batch_id}")
        if batch_id - folded >= fold_every:
            _set_base(read_profile_table(session, table_dir), table_dir, batch_id)

    writer = measures.writeStream.outputMode("update").foreachBatch(upsert) \
        .option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_profile_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current profile: per ``cust_id``, its row from the latest batch."""
    folded = _last_folded(spark, table_dir)
    base = spark.read.parquet(f"{table_dir}/base/through={folded}").withColumn("batch_id", F.lit(BEFORE_ALL))
    changes = read_if_there(spark, f"{table_dir}/changes/after={folded}")
    rows = base if changes is None else base.unionByName(
        changes.select(*PROFILE_COLUMNS, F.col("batch_id").cast("int")))
    latest = rows.groupBy("cust_id").agg(
        F.max(F.struct("batch_id", *PROFILE_COLUMNS[1:])).alias("_r"))
    return latest.select("cust_id", *[F.col(f"_r.{c}").alias(c) for c in PROFILE_COLUMNS[1:]])
