"""Customer and purchase reports.

Every report follows one shape: aggregate purchases per ``cust_id`` first
(partial aggregation on the map side, then one shuffle of at most one row
per key and map task), then join the per-key measures to the shoppers.  The
join reuses the aggregate's hash partitioning on ``cust_id``, so a report is
one shuffle of each input; a hot customer never reaches the join as more
than one row.

Purchases with a NULL ``cust_id`` form one group of their own; since NULL
never matches in a join, that group survives a full outer join as a row with
a NULL id, which is what the totals and profile reports want.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerpoint.functions.bands import age_band
from ledgerpoint.functions.text import as_text, join_fields, key_value_line
from ledgerpoint.operators import relational as rel
from ledgerpoint.sources import tables

ZERO_SUM = Decimal("0.00")
SUM_TYPE = T.DecimalType(22, 2)
MONEY = T.DecimalType(12, 2)


def _zero_money(dtype: T.DataType):
    return F.lit(ZERO_SUM).cast(dtype)


# --------------------------------------------------------------------------
# Per-customer measures over purchases
# --------------------------------------------------------------------------

def purchase_measures(purchases: DataFrame) -> DataFrame:
    """Per ``cust_id`` (NULL ids form one group): row count, sum of totals,
    fewest items, smallest and largest total.  Unused measures are pruned
    by the optimizer, so reports may select only what they need."""
    return purchases.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("num_trans"),
        F.sum("total").alias("total_sum"),
        F.min("num_items").alias("min_items"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
    )


def customers_in_age_range(shoppers: DataFrame, lo: int = 20, hi: int = 50) -> DataFrame:
    """Whole shopper rows with ``lo <= age <= hi``; NULL ages are left out."""
    return rel.filter_between(shoppers, "age", lo, hi)


def customer_profile(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Name, salary, purchase count, total spend and fewest items per customer
    id seen in either table (full outer join).  Measures over no purchases
    are 0, 0.00 and 0; name and salary are NULL for ids without a shopper."""
    measures = purchase_measures(purchases).select(
        "cust_id", "num_trans", "total_sum", "min_items")
    joined = shoppers.select("cust_id", "name", "salary").join(measures, "cust_id", "full")
    return joined.select(
        "cust_id", "name", "salary",
        F.coalesce("num_trans", F.lit(0).cast("long")).alias("num_trans"),
        F.coalesce("total_sum", _zero_money(SUM_TYPE)).alias("total_sum"),
        F.coalesce("min_items", F.lit(0)).alias("min_items"),
    )


def customer_totals(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Name, purchase count and total spend per customer id in either table."""
    return customer_profile(shoppers, purchases).select(
        "cust_id", "name", "num_trans", "total_sum")


def customer_spend_range(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Country code with the smallest and largest single purchase total per
    customer id in either table; 0.00 and 0.00 when there is no total."""
    measures = purchase_measures(purchases).select("cust_id", "min_total", "max_total")
    joined = shoppers.select("cust_id", "country_code").join(measures, "cust_id", "full")
    return joined.select(
        "cust_id", "country_code",
        F.coalesce("min_total", _zero_money(MONEY)).alias("min_total"),
        F.coalesce("max_total", _zero_money(MONEY)).alias("max_total"),
    )


def customer_spend_demographics(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per shopper row: age, gender and total spend (0.00 without purchases).

    Purchases of unknown or NULL customers find no shopper and drop out.
    """
    spend = purchases.where(F.col("cust_id").isNotNull()) \
        .groupBy("cust_id").agg(F.sum("total").alias("total_spend"))
    joined = shoppers.select("cust_id", "age", "gender").join(spend, "cust_id", "left")
    return joined.select(
        "cust_id", "age", "gender",
        F.coalesce("total_spend", _zero_money(SUM_TYPE)).alias("total_spend"))


def spend_by_age_gender_from_spend(per_customer: DataFrame) -> DataFrame:
    """Second pass: min, max and mean customer spend by age band and gender.

    ``per_customer`` has one row per customer with ``age``, ``gender`` and
    ``total_spend``.  The mean divides the exact decimal sum once by the
    number of customers in the group.  Gender is grouped exactly as stored.
    """
    banded = per_customer.select(age_band(F.col("age")).alias("age_group"),
                                 "gender", "total_spend")
    return banded.groupBy("age_group", "gender").agg(
        F.min("total_spend").alias("min_total"),
        F.max("total_spend").alias("max_total"),
        (F.sum("total_spend").cast("double") / F.count(F.lit(1))).alias("avg_total"),
    )


def spend_by_age_gender(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Min, max and mean of per-customer spend by age band and gender."""
    return spend_by_age_gender_from_spend(customer_spend_demographics(shoppers, purchases))


def least_active_customers(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Names of the shoppers tied for the fewest purchases.

    Counts are taken over ids that occur in purchases (``count(cust_id)``, so
    the NULL-id group counts 0 and, when present, holds the minimum alone).
    The minimum is a scalar subquery; only groups equal to it are joined to
    the shoppers.  Shared names give repeated rows.

    The null-safe join keeps Spark from filtering purchases for the join alone, so the
    minimum and the join share one scan and one shuffle of the counts.
    """
    counts = rel.group_count(purchases, "cust_id", counted="cust_id", name="num_trans")
    fewest = rel.filter_equal_to_min(counts, "num_trans")
    named = shoppers.where(F.col("cust_id").isNotNull()).select(F.col("cust_id").alias("shopper_id"), "name")
    return fewest.join(named, F.col("cust_id").eqNullSafe(F.col("shopper_id"))).select("name", "num_trans")


def active_customer_profile(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchase measures with name and salary for shoppers with purchases.

    Aggregate first, then an inner join; ``total_sum`` and ``min_items`` stay
    NULL when every total or item count of the customer is NULL.
    """
    measures = purchase_measures(purchases.where(F.col("cust_id").isNotNull())).select(
        "cust_id", "num_trans", "total_sum", "min_items")
    return measures.join(shoppers.select("cust_id", "name", "salary"), "cust_id", "inner") \
        .select("name", "salary", "num_trans", "total_sum", "min_items")


def country_size_extremes(shoppers: DataFrame, low: int = 2000, high: int = 5000) -> DataFrame:
    """Countries with ``>= high`` or ``<= low`` customers (NULL codes count 0)."""
    counts = rel.group_count(shoppers, "country_code", counted="country_code",
                             name="num_customers")
    return rel.filter_outside_band(counts, "num_customers", low, high)


def orphan_purchases(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchase rows whose non-NULL ``cust_id`` matches no shopper.

    The anti join runs on distinct purchase ids only, so purchases are never
    shuffled for it; the resulting set of orphan ids is then semi-joined back
    (broadcast when adaptive execution measures it small).
    """
    ids = rel.distinct_keys(purchases.where(F.col("cust_id").isNotNull()), "cust_id")
    orphan_ids = rel.rows_with_key_not_in(ids, shoppers.select("cust_id"), "cust_id")
    return rel.rows_with_key_in(purchases, orphan_ids, "cust_id")


def idle_customers(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Shopper rows whose ``cust_id`` occurs in no purchase."""
    active = rel.distinct_keys(purchases.where(F.col("cust_id").isNotNull()), "cust_id")
    return rel.rows_with_key_not_in(shoppers, active, "cust_id")


def repeated_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase ids received more than once, with copies, customer and total.

    Copies of an id are identical, so ``min`` picks their common value.
    """
    grouped = purchases.groupBy("trans_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("cust_id").alias("cust_id"),
        F.min("total").alias("total"))
    return grouped.where(F.col("copies") > 1)


def transaction_counts_from_purchases(purchases: DataFrame) -> DataFrame:
    """Purchase rows per non-NULL ``cust_id`` (orphans included)."""
    return purchases.where(F.col("cust_id").isNotNull()) \
        .groupBy("cust_id").agg(F.count(F.lit(1)).alias("num_trans"))


# --------------------------------------------------------------------------
# Text renderings of the reports
# --------------------------------------------------------------------------

def customer_profile_lines(profile: DataFrame) -> DataFrame:
    """``cust_id<TAB>name,salary,num_trans,total_sum,min_items`` lines."""
    return profile.select(key_value_line(
        [F.col("cust_id")],
        [F.col("name"), F.col("salary"), F.col("num_trans"),
         F.col("total_sum"), F.col("min_items")]).alias("line"))


def customer_totals_lines(totals: DataFrame) -> DataFrame:
    return totals.select(key_value_line(
        [F.col("cust_id")],
        [F.col("name"), F.col("num_trans"), F.col("total_sum")]).alias("line"))


def customer_spend_range_lines(ranges: DataFrame) -> DataFrame:
    return ranges.select(key_value_line(
        [F.col("cust_id")],
        [F.col("country_code"), F.col("min_total"), F.col("max_total")]).alias("line"))


def customer_spend_demographics_lines(per_customer: DataFrame) -> DataFrame:
    """Intermediate ``cust_id<TAB>,age,gender,total_spend`` lines."""
    return per_customer.select(key_value_line(
        [F.col("cust_id")],
        [F.col("age"), F.col("gender"), F.col("total_spend")],
        value_prefix=",").alias("line"))


def spend_by_age_gender_lines(groups: DataFrame) -> DataFrame:
    """``"age_group",gender<TAB>,min,max,avg``; the band label is quoted
    because it contains a comma."""
    label = F.concat(F.lit('"'), F.col("age_group"), F.lit('"'))
    key = join_fields(label, as_text(F.col("gender")))
    value = join_fields(as_text(F.col("min_total")), as_text(F.col("max_total")),
                        as_text(F.col("avg_total")))
    return groups.select(F.concat(key, F.lit("\t,"), value).alias("line"))


def delimited_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """Headerless comma-joined lines; NULLs are empty fields."""
    return df.select(join_fields(*[as_text(F.col(c)) for c in columns]).alias("line"))


# --------------------------------------------------------------------------
# Runners over a data folder
# --------------------------------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.shoppers(spark, data_dir), tables.purchases(spark, data_dir)


def run_customers_in_age_range(spark: SparkSession, data_dir: str,
                               lo: int = 20, hi: int = 50) -> DataFrame:
    return customers_in_age_range(tables.shoppers(spark, data_dir), lo, hi)


def run_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_totals(*_inputs(spark, data_dir))


def run_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_profile(*_inputs(spark, data_dir))


def run_customer_spend_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend_range(*_inputs(spark, data_dir))


def run_customer_spend_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend_demographics(*_inputs(spark, data_dir))


def run_spend_by_age_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_by_age_gender(*_inputs(spark, data_dir))


def run_least_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return least_active_customers(*_inputs(spark, data_dir))


def run_active_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_customer_profile(*_inputs(spark, data_dir))


def run_country_size_extremes(spark: SparkSession, data_dir: str,
                              low: int = 2000, high: int = 5000) -> DataFrame:
    return country_size_extremes(tables.shoppers(spark, data_dir), low, high)


def run_orphan_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_purchases(*_inputs(spark, data_dir))


def run_idle_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return idle_customers(*_inputs(spark, data_dir))


def run_repeated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_purchases(tables.purchases(spark, data_dir))


def run_transaction_counts_from_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_counts_from_purchases(tables.purchases(spark, data_dir))


def run_customer_profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_profile_lines(run_customer_profile(spark, data_dir))


def spend_by_country(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Customers, purchases and total spend per country code.

    Purchases are added up per customer before the join.  Those of unknown
    customers belong to the NULL country, like those of customers without a code.
    """
    spend = purchases.groupBy("cust_id").agg(F.count(F.lit(1)).alias("bought"), F.sum("total").alias("spent"))
    return (shoppers.select("cust_id", "country_code", F.lit(1).alias("known")).join(spend, "cust_id", "full_outer")
            .groupBy("country_code")
            .agg(F.count("known").alias("num_customers"),
                 F.coalesce(F.sum("bought"), F.lit(0)).alias("num_purchases"),
                 F.coalesce(F.sum("spent"), F.lit(0)).cast(SUM_TYPE).alias("total_spend")))


def run_spend_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_by_country(tables.shoppers(spark, data_dir), tables.purchases(spark, data_dir))
