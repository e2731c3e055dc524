"""Generators, text files and centroid side files."""

import os

from pyspark.sql import functions as F

from ledgerpoint.operators import generate
from ledgerpoint.plans import points as pp
from ledgerpoint.sources.centroid_files import read_centroid_file, write_centroid_file


def _counts(spark):
    # Made-up count table: a repeated id, zero, negative and null counts,
    # and one customer far larger than the chunk size used below.
    return spark.createDataFrame(
        [(1, 3), (2, 0), (3, -1), (4, None), (5, 2), (5, 4), (7, 250), (9, 1)],
        "cust_id long, num_trans int")


def test_generated_transactions_follow_counts(spark):
    tx = generate.generate_transactions(_counts(spark), seed=5, buckets=4, chunk=16)
    rows = tx.collect()
    n = 3 + 6 + 250 + 1
    assert sorted(r.trans_id for r in rows) == list(range(1, n + 1))
    per = {}
    for r in rows:
        per[r.cust_id] = per.get(r.cust_id, 0) + 1
    assert per == {1: 3, 5: 6, 7: 250, 9: 1}
    assert all(10 <= r.total <= 1000 and r.total == int(r.total) for r in rows)
    assert all(1 <= r.num_items <= 10 for r in rows)
    assert all(20 <= len(r.description) <= 50 and set(r.description) <= set(generate_letters())
               for r in rows)


def generate_letters():
    from ledgerpoint.functions.hashing import LETTERS
    return LETTERS


def test_generation_ignores_partitioning_and_follows_seed(spark):
    counts = _counts(spark)
    a = generate.generate_transactions(counts.repartition(1), seed=5, buckets=4, chunk=16)
    b = generate.generate_transactions(counts.repartition(5), seed=5, buckets=4, chunk=16)
    c = generate.generate_transactions(counts, seed=6, buckets=4, chunk=16)
    d = generate.generate_transactions(counts, seed=5, buckets=64)
    assert sorted(a.collect()) == sorted(d.collect())
    assert _rows(a) == _rows(b)
    assert _rows(a) != _rows(c)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_generated_counts_round_trip(spark, sf_mid):
    purchases = spark.read.parquet(f"{sf_mid}/purchases.parquet")
    counts = purchases.where("cust_id is not null").groupBy("cust_id") \
        .agg(F.count(F.lit(1)).cast("int").alias("num_trans"))
    made = generate.generate_transactions(counts, seed=1)
    got = {r.cust_id: r.n for r in made.groupBy("cust_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    want = {r.cust_id: r.num_trans for r in counts.collect()}
    assert got == want


def test_generated_lines_use_fixed_formats(spark):
    tx = generate.generate_transactions(_counts(spark), seed=5)
    line = generate.transaction_lines(tx.where("trans_id = 1")).first().line
    fields = line.split(",")
    assert len(fields[0]) == 9 and len(fields[1]) == 5 and fields[2].endswith(".00")
    customers = generate.generate_customers(spark, 20, seed=3)
    assert customers.count() == 20
    assert generate.customer_lines(customers).first().line.startswith("00001,")
    assert generate.generate_points(spark, 100, seed=3).where("x < 0 or x > 10000").count() == 0
    k = generate.generate_centroids(spark, seed=3).count()
    assert 10 <= k <= 100


def test_centroid_file_round_trip(spark, sf_mid, scratch):
    seeds = pp.seeds_of(spark.read.parquet(f"{sf_mid}/seed_centroids.parquet"), 2)
    path = os.path.join(scratch, "centroids")
    write_centroid_file(seeds, path)
    back = read_centroid_file(spark, path)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in seeds.collect())
    assert sorted(tuple(r) for r in pp.run_centroid_file_roundtrip(spark, sf_mid).collect()) == \
        sorted(tuple(r) for r in seeds.collect())
