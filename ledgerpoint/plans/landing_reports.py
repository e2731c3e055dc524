"""Reports over delivered text files (the landing table).

The checked jobs keep only well-formed lines (the rest go to quarantine),
resolve a customer id given on several customer lines to the line with the
greatest ``(file_path, line_no)`` and then run the same report functions as
over the Parquet tables.  The lenient jobs read only the files named exactly
``customers.txt`` and ``transactions.txt`` and turn every line into a row.

Resolving repeated customer ids is a ``max`` over a struct ordered by
``(file_path, line_no)``: a grouped aggregate with partial aggregation, not a
window, so no task ever sorts all lines of one id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerpoint.functions import text as tx
from ledgerpoint.plans import reports
from ledgerpoint.session import scratch_path
from ledgerpoint.sources import landing, tables
from ledgerpoint.sources.text_files import read_named_files, write_named_files

CUSTOMER_FIELDS = ["name", "age", "gender", "country_code", "salary"]


def latest_per_customer(customer_rows: DataFrame) -> DataFrame:
    """One row per non-NULL ``cust_id``: the fields of its line with the
    greatest ``(file_path, line_no)``."""
    latest = F.max(F.struct("file_path", "line_no", *CUSTOMER_FIELDS)).alias("_latest")
    return customer_rows.where(F.col("cust_id").isNotNull()) \
        .groupBy("cust_id").agg(latest) \
        .select("cust_id", *[F.col(f"_latest.{c}").alias(c) for c in CUSTOMER_FIELDS])


def checked_shoppers(lines: DataFrame) -> DataFrame:
    """Shoppers from the well-formed customer lines, one row per id."""
    return latest_per_customer(landing.well_formed_rows(lines, "customers"))


def transactions_with_customer_at_delivery(lines: DataFrame) -> DataFrame:
    """Every well-formed transaction line with the customer data that was valid when it was delivered.

    A delivery is a folder, and folders follow each other by name.  The customer line comes from the
    same or the latest earlier delivery that has one for the id; its last one counts.  Without such a line the
    customer's fields are NULL.  Later deliveries never change the rows of earlier ones.

    The valid line is worked out once for each customer and delivery, from a few rows per customer.  Transactions then
    join on both, so the lines of one very active customer are spread over its deliveries.
    """
    delivery = F.regexp_extract("file_path", "^(?s:.*)/", 0)
    rows = lambda name, kind: landing.well_formed_rows(landing.lines_of_files_named(lines, [name]), kind).withColumn("delivery", delivery)
    bought = rows("transactions.txt", "transactions").select(
        "file_path", "line_no", "delivery", "trans_id", "cust_id", "total", "num_items")
    line = F.struct("line_no", F.col("file_path").alias("path"), *CUSTOMER_FIELDS)
    known = rows("customers.txt", "customers").groupBy("cust_id", "delivery").agg(F.max(line).alias("line"))
    so_far = Window.partitionBy("cust_id").orderBy("delivery").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    valid = (bought.select("cust_id", "delivery").distinct().join(known, ["cust_id", "delivery"], "full")
             .withColumn("line", F.last("line", ignorenulls=True).over(so_far)))
    return bought.join(valid, ["cust_id", "delivery"], "left").select(
        "file_path", "line_no", "trans_id", "cust_id", "total", "num_items", F.col("line.path").alias("customer_path"),
        F.col("line.line_no").alias("customer_line_no"), *(f"line.{name}" for name in CUSTOMER_FIELDS))


def landing_text_round_trip(lines: DataFrame, path: str) -> DataFrame:
    """Write the delivered files below ``path`` as text files and read them back, unchanged."""
    write_named_files(lines, path)
    return read_named_files(lines.sparkSession, path)


def checked_purchases(lines: DataFrame) -> DataFrame:
    """Purchases from the well-formed transaction lines, repeats kept."""
    return landing.well_formed_rows(lines, "transactions").drop("file_path", "line_no")


def checked_points(lines: DataFrame) -> DataFrame:
    """Points from the well-formed point lines, repeats kept."""
    return landing.well_formed_rows(lines, "points").select("x", "y")


def lenient_shoppers(lines: DataFrame) -> DataFrame:
    """Every line of files named exactly ``customers.txt``, parsed leniently."""
    return landing.parse_lines(landing.lines_of_files_named(lines, ["customers.txt"]),
                               "customers")


def lenient_purchases(lines: DataFrame) -> DataFrame:
    """Every line of files named exactly ``transactions.txt``, parsed leniently."""
    return landing.parse_lines(landing.lines_of_files_named(lines, ["transactions.txt"]),
                               "transactions")


def customer_age_lookup(lines: DataFrame) -> DataFrame:
    """``cust_id -> age`` from all customer files (``.bak`` included), parsed
    leniently; the greatest ``(file_path, line_no)`` wins, its age may be NULL."""
    return latest_per_customer(landing.parse_kind(lines, "customers")).select("cust_id", "age")


def duplicate_customer_lines(lines: DataFrame) -> DataFrame:
    """Customer ids on more than one customer line, with the number of lines
    and of distinct field tuples (NULLs compare equal)."""
    rows = landing.parse_kind(lines, "customers").where(F.col("cust_id").isNotNull())
    per_variant = rows.groupBy("cust_id", *CUSTOMER_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    per_id = per_variant.groupBy("cust_id").agg(F.sum("n").alias("lines"),
                                                F.count(F.lit(1)).alias("variants"))
    return per_id.where(F.col("lines") > 1)


def customer_lines_in_age_range(lines: DataFrame, lo: int = 20, hi: int = 50) -> DataFrame:
    """Customer-file lines whose third field is a strict integer in [lo, hi]."""
    name = tx.file_name(F.col("file_path"))
    fields = tx.split_fields(tx.drop_one_trailing_cr(F.col("line")))
    age = tx.parse_long(tx.field(fields, 2))
    return lines.where(name.contains("customers.txt") & age.between(lo, hi)) \
        .select("file_path", "line_no", name.alias("file_name"), "line")


def customer_lines_in_age_range_text(selected: DataFrame) -> DataFrame:
    """``file_name<TAB>line`` output lines."""
    return selected.select(F.concat(F.col("file_name"), F.lit("\t"), F.col("line")).alias("line"))


def landing_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: name, kind, lines, malformed lines (NULL without a kind) and
    repeated lines (lines minus distinct line texts).

    Two-level aggregation: first per ``(file_path, line)``, which partial
    aggregation collapses even for a file made of one repeated line, then
    per file.
    """
    flagged = landing.flag_lines(lines)
    per_text = flagged.groupBy("file_path", "file_name", "kind", "line").agg(
        F.count(F.lit(1)).alias("n"), F.count("reason").alias("bad"))
    per_file = per_text.groupBy("file_path", "file_name", "kind").agg(
        F.sum("n").alias("lines"), F.sum("bad").alias("bad"),
        F.count(F.lit(1)).alias("distinct_lines"))
    return per_file.select(
        "file_path", "file_name", "kind", "lines",
        F.when(F.col("kind").isNotNull(), F.col("bad")).alias("malformed"),
        (F.col("lines") - F.col("distinct_lines")).alias("repeated_lines"))


# --------------------------------------------------------------------------
# Checked reports from files
# --------------------------------------------------------------------------

def customer_totals_from_files(lines: DataFrame) -> DataFrame:
    return reports.customer_totals(checked_shoppers(lines), checked_purchases(lines))


def customer_profile_from_files(lines: DataFrame) -> DataFrame:
    return reports.customer_profile(checked_shoppers(lines), checked_purchases(lines))


def customer_spend_range_from_files(lines: DataFrame) -> DataFrame:
    return reports.customer_spend_range(checked_shoppers(lines), checked_purchases(lines))


def customer_spend_demographics_from_files(lines: DataFrame) -> DataFrame:
    return reports.customer_spend_demographics(checked_shoppers(lines), checked_purchases(lines))


def spend_by_age_gender_from_files(lines: DataFrame) -> DataFrame:
    return reports.spend_by_age_gender(checked_shoppers(lines), checked_purchases(lines))


# --------------------------------------------------------------------------
# Lenient reports from files
# --------------------------------------------------------------------------

def least_active_customers_from_files(lines: DataFrame) -> DataFrame:
    return reports.least_active_customers(lenient_shoppers(lines), lenient_purchases(lines))


def active_customer_profile_from_files(lines: DataFrame) -> DataFrame:
    return reports.active_customer_profile(lenient_shoppers(lines), lenient_purchases(lines))


def country_size_extremes_from_files(lines: DataFrame, low: int = 2000,
                                     high: int = 5000) -> DataFrame:
    return reports.country_size_extremes(lenient_shoppers(lines), low, high)


# --------------------------------------------------------------------------
# Runners over a data folder
# --------------------------------------------------------------------------

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.landing_lines(spark, data_dir)


def run_select_lines_by_file_name(spark: SparkSession, data_dir: str,
                                  part: str = "customers.txt") -> DataFrame:
    return landing.select_lines_by_file_name(_lines(spark, data_dir), part)


def run_parse_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.parse_kind(_lines(spark, data_dir), "customers")


def run_parse_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.parse_kind(_lines(spark, data_dir), "transactions")


def run_parse_point_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.parse_kind(_lines(spark, data_dir), "points")


def run_quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.quarantine(_lines(spark, data_dir))


def run_load_customer_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.load_strict(_lines(spark, data_dir), "customers")


def run_load_transaction_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.load_strict(_lines(spark, data_dir), "transactions")


def run_load_point_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.load_strict(_lines(spark, data_dir), "points")


def run_landing_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_file_summary(_lines(spark, data_dir))


def run_customer_age_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_age_lookup(_lines(spark, data_dir))


def run_customer_lines_in_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_lines_in_age_range(_lines(spark, data_dir))


def run_duplicate_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_customer_lines(_lines(spark, data_dir))


def run_customer_totals_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_totals_from_files(_lines(spark, data_dir))


def run_customer_profile_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_profile_from_files(_lines(spark, data_dir))


def run_customer_spend_range_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend_range_from_files(_lines(spark, data_dir))


def run_customer_spend_demographics_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_spend_demographics_from_files(_lines(spark, data_dir))


def run_spend_by_age_gender_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend_by_age_gender_from_files(_lines(spark, data_dir))


def run_least_active_customers_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return least_active_customers_from_files(_lines(spark, data_dir))


def run_active_customer_profile_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_customer_profile_from_files(_lines(spark, data_dir))


def run_country_size_extremes_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return country_size_extremes_from_files(_lines(spark, data_dir))


def run_transactions_with_customer_at_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions_with_customer_at_delivery(_lines(spark, data_dir))


def run_landing_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_text_round_trip(_lines(spark, data_dir), scratch_path(spark, "delivered"))
