"""Streaming profile and ingest: equal to the batch jobs, restart-safe."""

import os
import random

import pytest

from pyspark.sql import functions as F
from ledgerpoint.plans import reports, streams
from ledgerpoint.sources import landing
from ledgerpoint.streaming import landing as ingest
from ledgerpoint.streaming import outliers, profile
from tests.helpers import assert_same_rows, spark_rows


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files, each in its own staging folder."""
    with_part = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        with_part.where(F.col("_part") == i).drop("_part").coalesce(1) \
            .write.parquet(os.path.join(folder, f"stage-{i}"))
    files = []
    for i in range(parts):
        stage = os.path.join(folder, f"stage-{i}")
        files += [os.path.join(stage, f) for f in os.listdir(stage) if f.endswith(".parquet")]
    return files


def _deliver(files, inbox, first=0):
    os.makedirs(inbox, exist_ok=True)
    for i, path in enumerate(files, start=first):
        os.link(path, os.path.join(inbox, f"batch-{i:03d}.parquet"))


def test_profile_stream_survives_restart(spark, odd_dir, scratch):
    shoppers = spark.read.parquet(f"{odd_dir}/shoppers.parquet")
    purchases = spark.read.parquet(f"{odd_dir}/purchases.parquet")
    files = _split(purchases, os.path.join(scratch, "staging"), 6)
    inbox = os.path.join(scratch, "inbox")
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    _deliver(files[:2], inbox)
    stream = profile.purchase_stream(spark, inbox, files_per_batch=1)
    profile.start_profile_stream(stream, shoppers, table, checkpoint).awaitTermination()
    _deliver(files[2:], inbox, first=2)
    stream = profile.purchase_stream(spark, inbox, files_per_batch=2)
    profile.start_profile_stream(stream, shoppers, table, checkpoint).awaitTermination()
    stream = profile.purchase_stream(spark, inbox, files_per_batch=2)
    profile.start_profile_stream(stream, shoppers, table, checkpoint).awaitTermination()
    got = profile.read_profile_table(spark, table)
    assert_same_rows(got, spark_rows(reports.customer_profile(shoppers, purchases)))


def test_profile_changes_are_folded_into_the_base(spark, odd_dir, scratch):
    shoppers = spark.read.parquet(f"{odd_dir}/shoppers.parquet")
    purchases = spark.read.parquet(f"{odd_dir}/purchases.parquet")
    inbox, table = os.path.join(scratch, "inbox"), os.path.join(scratch, "table")
    _deliver(_split(purchases, os.path.join(scratch, "staging"), 5), inbox)
    stream = profile.purchase_stream(spark, inbox, files_per_batch=1)
    profile.start_profile_stream(stream, shoppers, table, os.path.join(scratch, "ckpt"), fold_every=2).awaitTermination()
    assert sorted(os.listdir(f"{table}/changes")) == ["after=-1", "after=1", "after=3"]
    expected = spark_rows(reports.customer_profile(shoppers, purchases))
    assert_same_rows(profile.read_profile_table(spark, table), expected)
    # A base that was written but not put in force, as after a stop midway, changes nothing.
    shoppers.limit(0).write.parquet(f"{table}/base/through=4")
    assert_same_rows(profile.read_profile_table(spark, table), expected)


def test_profile_runner_equals_batch(spark, sf_small):
    got = streams.run_streaming_customer_profile(spark, sf_small)
    assert_same_rows(got, spark_rows(reports.run_customer_profile(spark, sf_small)))


def test_landing_ingest_survives_restart(spark, odd_dir, scratch):
    lines = spark.read.parquet(f"{odd_dir}/landing_lines.parquet")
    files = _split(lines, os.path.join(scratch, "staging"), 4)
    inbox = os.path.join(scratch, "inbox")
    out, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _deliver(files[:1], inbox)
    ingest.start_landing_ingest(ingest.landing_stream(spark, inbox), out, checkpoint).awaitTermination()
    _deliver(files[1:], inbox, first=1)
    ingest.start_landing_ingest(ingest.landing_stream(spark, inbox, files_per_batch=1),
                                out, checkpoint).awaitTermination()
    status = ingest.ingest_status(spark, out)
    expected = landing.classify_lines(lines).select("file_path", "line_no", "kind", "well_formed")
    assert_same_rows(status, spark_rows(expected))
    for kind in ingest.KINDS:
        assert_same_rows(ingest.read_output(spark, out, kind),
                         spark_rows(landing.well_formed_rows(lines, kind)))
    assert_same_rows(ingest.read_output(spark, out, "quarantine"),
                     spark_rows(landing.quarantine(lines)))


def test_tables_stored_as_folders_are_streamed_whole(spark, sf_small, scratch):
    for name in ("shoppers", "purchases", "landing_lines"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    streamed = streams.run_streaming_customer_profile(spark, scratch)
    assert_same_rows(streamed, [tuple(r) for r in reports.run_customer_profile(spark, sf_small).collect()])
    lines = streams.run_streaming_landing_ingest(spark, scratch)
    assert_same_rows(lines, [tuple(r) for r in streams.run_streaming_landing_ingest(spark, sf_small).collect()])


def test_a_batch_of_points_that_stopped_midway_counts_once(spark, scratch):
    table = os.path.join(scratch, "table")
    first, second = (spark.createDataFrame(rows, "x long, y long") for rows in ([(0, 0), (50, 50)], [(1, 1), (50, 50)]))
    outliers._take_in(first, 0, 5, 1, table, 50)
    # What a batch leaves that stopped before it was in force.
    second.selectExpr("x", "y", "7L AS copies").write.parquet(f"{table}/points/since=0/batch_id=1")
    assert {(r.x, r.y, r.copies) for r in outliers.read_outlier_table(spark, table).collect()} == {(0, 0, 1), (50, 50, 1)}
    for _ in range(2):
        outliers._take_in(second.limit(1), 1, 5, 1, table, 50)
        assert {tuple(r) for r in outliers.read_outlier_table(spark, table).collect()} == {(50, 50, 1)}


def test_outlier_stream_does_not_broadcast_the_points(spark, scratch, no_large_broadcast):
    table = os.path.join(scratch, "table")
    # Every point stands alone until the second batch repeats it.
    points = spark.range(2000).selectExpr("id * 100 AS x", "id % 7 AS y")
    for batch_id, left in [(0, 2000), (1, 0)]:
        outliers._take_in(points, batch_id, 5, 1, table, 50)
        assert outliers.read_outlier_table(spark, table).count() == left


def test_outlier_stream_takes_points_without_coordinates_repeats_and_empty_batches(spark, scratch):
    batches = [([(0, 0), (0, 0), (None, 0), (0, None), (-9, -9)], {(0, 0, 2), (-9, -9, 1)}),
               ([], {(0, 0, 2), (-9, -9, 1)}),
               ([(0, 0), (-9, -9), (None, None)], {(-9, -9, 2)})]
    for batch_id, (rows, left) in enumerate(batches):
        outliers._take_in(spark.createDataFrame(rows, "x long, y long"), batch_id, 5, 2, scratch, 50)
        assert {tuple(r) for r in outliers.read_outlier_table(spark, scratch).collect()} == left
