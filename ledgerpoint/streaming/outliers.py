"""Distance-based outliers kept current while points arrive as a stream.

Points only ever gain neighbours, so a point that has enough of them is done with for
good.  A micro-batch therefore asks about two kinds of points only: those that it
brings and the outliers so far.  Where enough of them lie in one small block, its
count settles them.  Only the others are compared with the points around them.

Everything is kept as Parquet below one folder:

* ``points/since=<m>/batch_id=<n>``  distinct points of batch ``n`` with their number of rows,
* ``outliers/batch_id=<n>``          all outliers after batch ``n``,
* ``done/batch_id=<n>``              one row, written last, that puts batch ``n`` in force.

A batch that stopped midway is not in force, and its replay overwrites what it left.
A replay of a batch in force changes nothing.  Every ``fold_every`` batches all points
are merged into one folder, which starts a new ``since``.  Folders of older batches
are never read again and may be removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerpoint.operators import spatial
from ledgerpoint.schemas import POINTS
from ledgerpoint.sources.tables import read_if_there

OUTLIERS = "x long, y long, copies long, within long"


def point_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Points arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(POINTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_outlier_stream(points: DataFrame, r: int, k: int, table_dir: str, checkpoint_dir: str,
                         available_now: bool = True, fold_every: int = 50) -> StreamingQuery:
    """Keep the points with fewer than ``k`` others within ``r`` below ``table_dir``.

    ``points`` is a streaming DataFrame with ``x`` and ``y``.  A table belongs to one ``r`` and ``k``.
    """
    spatial.check_radius(r)
    spatial.check_k(k)

    def update(batch: DataFrame, batch_id: int) -> None:
        _take_in(batch, batch_id, r, k, table_dir, fold_every)

    writer = points.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_outlier_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current outliers: ``x``, ``y`` and ``copies``, the number of rows there."""
    last, _ = _in_force(spark, table_dir)
    return _outliers_after(spark, table_dir, last).select("x", "y", "copies")


def _take_in(batch: DataFrame, batch_id: int, r: int, k: int, table_dir: str, fold_every: int) -> None:
    spark = batch.sparkSession
    last, since = _in_force(spark, table_dir)
    if last is not None and batch_id <= last:
        return
    start = batch_id if since is None else since
    arrived_path = f"{table_dir}/points/since={start}/batch_id={batch_id}"
    spatial.weighted_points(batch.where("x IS NOT NULL AND y IS NOT NULL")).write.mode("overwrite").parquet(arrived_path)
    arrived = spark.read.parquet(arrived_path)
    so_far = spark.read.parquet(f"{table_dir}/points/since={start}").where(F.col("batch_id") <= batch_id)
    points = so_far.groupBy("x", "y").agg(F.sum("copies").alias("copies"))

    side = 2 * r
    # The batch's rows and those of earlier outliers are different rows, so no block seems fuller than it is.
    unsettled = arrived.select("x", "y", "copies").union(_outliers_after(spark, table_dir, last).select("x", "y", "copies"))
    unsettled = spatial.celled(unsettled, side).repartition("gx", "gy")
    asked = spatial.sparse_points(unsettled, side, r, k).select("x", "y", "gx", "gy").distinct()
    # A point counts itself among the rows within reach.
    (spatial.rows_within(asked, spatial.celled(points, side), side, r).where(F.col("within") <= k)
     .write.mode("overwrite").parquet(f"{table_dir}/outliers/batch_id={batch_id}"))

    if batch_id - start >= fold_every:
        start = batch_id
        points.write.mode("overwrite").parquet(f"{table_dir}/points/since={start}/batch_id={batch_id}")
    (spark.range(1).select(F.lit(batch_id).cast("long").alias("last"), F.lit(start).cast("long").alias("start")).coalesce(1)
     .write.mode("overwrite").parquet(f"{table_dir}/done/batch_id={batch_id}"))


def _in_force(spark: SparkSession, table_dir: str) -> tuple[int | None, int | None]:
    """The last finished batch and the ``since`` folder that its points are in; nothing before the first one."""
    done = read_if_there(spark, f"{table_dir}/done")
    newest = None if done is None else done.agg(F.max(F.struct("last", "start")).alias("newest")).first().newest
    return (None, None) if newest is None else (newest.last, newest.start)


def _outliers_after(spark: SparkSession, table_dir: str, batch_id: int | None) -> DataFrame:
    if batch_id is None:
        return spark.createDataFrame([], OUTLIERS)
    return spark.read.schema(OUTLIERS).parquet(f"{table_dir}/outliers/batch_id={batch_id}")
