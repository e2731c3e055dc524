"""Hot keys: one customer holding a third of all purchases."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerpoint.operators import generate
from ledgerpoint.plans import reports


def test_reports_with_a_hot_customer(spark):
    # Made-up data: customer 7 holds a third of all purchase rows, customer
    # 99 is an orphan, and a few rows have no customer.
    shoppers = spark.createDataFrame(
        [(i, f"c{i}", 20 + i, "male", 1, Decimal("100.00")) for i in range(1, 21)],
        "cust_id long, name string, age int, gender string, country_code int, salary decimal(12,2)")
    rows = spark.range(30000).select(
        F.col("id").alias("trans_id"),
        F.when(F.col("id") % 3 == 0, F.lit(7))
         .when(F.col("id") % 1000 == 1, F.lit(None))
         .when(F.col("id") % 997 == 2, F.lit(99))
         .otherwise(F.col("id") % 20 + 1).cast("long").alias("cust_id"),
        (F.col("id") % 50).cast("decimal(12,2)").alias("total"),
        (F.col("id") % 9 + 1).cast("int").alias("num_items"),
        F.lit("x").alias("description"))
    profile = {r.cust_id: r for r in reports.customer_profile(shoppers, rows).collect()}
    expected_hot = rows.where("cust_id = 7").count()
    assert profile[7].num_trans == expected_hot
    assert sum(r.num_trans for r in profile.values()) == 30000
    assert profile[None].name is None and profile[99].name is None
    orphans = reports.orphan_purchases(shoppers, rows)
    assert orphans.count() == rows.where("cust_id = 99").count()


def test_generator_spreads_a_hot_count(spark):
    counts = spark.createDataFrame([(7, 120000), (8, 3)], "cust_id long, num_trans int")
    made = generate.generate_transactions(counts, seed=2, chunk=10000)
    per = {r.cust_id: r.n for r in made.groupBy("cust_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per == {7: 120000, 8: 3}
    assert made.agg(F.min("trans_id"), F.max("trans_id"), F.countDistinct("trans_id")).first() == \
        (1, 120003, 120003)
