"""Ingest delivered lines as they land: typed tables plus a quarantine.

Every micro-batch of landing lines is classified with the same rules as the
batch loaders (``sources.landing``).  ``foreachBatch`` writes, for batch
``n``:

* ``<out>/<kind>/batch_id=n``     well-formed lines, typed per kind,
* ``<out>/quarantine/batch_id=n`` malformed lines with the reason,
* ``<out>/status/batch_id=n``     one row per line of a kind with
  ``well_formed``.

A replayed batch overwrites its own folders, and the checkpoint records
which input has been committed, so a stop and restart neither loses nor
duplicates a line.  The classification is per line, so no state is kept.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerpoint.schemas import LANDING_LINES
from ledgerpoint.sources import landing

KINDS = ["customers", "transactions", "points"]
OUTPUTS = KINDS + ["quarantine", "status"]


def landing_stream(spark: SparkSession, folder: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Landing lines arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(LANDING_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def write_batch(lines: DataFrame, out_dir: str, batch_id: int) -> None:
    """Classify one batch of lines and write every output for it."""
    cached = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for kind in KINDS:
            landing.well_formed_rows(cached, kind).write.mode("overwrite") \
                .parquet(f"{out_dir}/{kind}/batch_id={batch_id}")
        landing.quarantine(cached).write.mode("overwrite") \
            .parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        landing.classify_lines(cached).select("file_path", "line_no", "kind", "well_formed") \
            .write.mode("overwrite").parquet(f"{out_dir}/status/batch_id={batch_id}")
    finally:
        cached.unpersist()


def start_landing_ingest(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the ingest of a streaming DataFrame of landing lines."""
    writer = lines.writeStream.foreachBatch(
        lambda batch, batch_id: write_batch(batch, out_dir, batch_id)) \
        .option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_output(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One of the ingest outputs (``customers``, ``transactions``,
    ``points``, ``quarantine`` or ``status``) without the batch column."""
    if name not in OUTPUTS:
        raise ValueError(f"unknown output {name!r}")
    return spark.read.parquet(f"{out_dir}/{name}").drop("batch_id")


def ingest_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """``file_path, line_no, kind, well_formed`` for every ingested line."""
    return read_output(spark, out_dir, "status").select(
        "file_path", "line_no", "kind", F.col("well_formed").cast("boolean"))
