"""Whole jobs: read inputs from paths, compute, write text output.

Each job takes its input and output locations as arguments, like the batch
jobs it replaces, and writes Hadoop-style text: ``key<TAB>value`` lines
with comma-joined parts, or headerless comma-separated lines.  Delivered
text is read either from a folder of text files or from a landing table
(Parquet with ``file_path, line_no, line``).  Jobs over delivered files
also write the malformed lines they skipped to ``<out>/quarantine``.

Output folders are written with Spark's commit protocol, so a failed job
leaves no partial result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerpoint.functions.text import as_text, file_name, join_fields
from ledgerpoint.operators import clustering, generate, spatial
from ledgerpoint.plans import landing_reports as lr
from ledgerpoint.plans import reports
from ledgerpoint.schemas import POINTS
from ledgerpoint.sources import landing
from ledgerpoint.sources.centroid_files import read_centroid_file, write_centroid_file
from ledgerpoint.sources.text_files import read_lines, write_lines


def load_landing(spark: SparkSession, source: str, *names: str) -> DataFrame:
    """Landing lines from a Parquet landing table or a folder of text files.

    Of a folder, only files whose name matches one of ``names`` are read, if given.
    """
    if source.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(source)
    return read_lines(spark, source, f"{{{','.join(names)}}}" if names else None)


def _write_quarantine(lines: DataFrame, out: str) -> None:
    landing.quarantine(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")


def customer_report_job(spark: SparkSession, shoppers_path: str, purchases_path: str,
                        out: str, report: str) -> None:
    """One customer report over Parquet shoppers and purchases."""
    shoppers = spark.read.parquet(shoppers_path)
    purchases = spark.read.parquet(purchases_path)
    write_report_lines(spark, shoppers, purchases, out, report)


def customer_report_from_files_job(spark: SparkSession, source: str, out: str,
                                   report: str) -> None:
    """One customer report over delivered files.

    The checked reports (totals, profile, spend range, age and gender) keep
    well-formed lines and quarantine the rest; the lenient ones (least
    active, active profile, country sizes) parse every line of the files
    named exactly ``customers.txt`` and ``transactions.txt``.
    """
    if report in ("least_active_customers", "active_customer_profile"):
        shoppers = lr.lenient_shoppers(load_landing(spark, source, "customers.txt"))
        purchases = lr.lenient_purchases(load_landing(spark, source, "transactions.txt"))
    elif report == "country_size_extremes":
        shoppers, purchases = lr.lenient_shoppers(load_landing(spark, source, "customers.txt")), None
    else:
        lines = load_landing(spark, source, "*customers.txt*", "*transactions.txt*") \
            .where(landing.file_kind(file_name(F.col("file_path"))).isin("customers", "transactions"))
        _write_quarantine(lines, out)
        shoppers, purchases = lr.checked_shoppers(lines), lr.checked_purchases(lines)
    write_report_lines(spark, shoppers, purchases, out, report)


def write_report_lines(spark: SparkSession, shoppers: DataFrame, purchases: DataFrame | None,
                       out: str, report: str, low: int = 2000, high: int = 5000) -> None:
    result = f"{out}/result"
    if report == "customer_totals":
        write_lines(reports.customer_totals_lines(reports.customer_totals(shoppers, purchases)),
                    result)
    elif report == "customer_profile":
        write_lines(reports.customer_profile_lines(reports.customer_profile(shoppers, purchases)),
                    result)
    elif report == "customer_spend_range":
        write_lines(reports.customer_spend_range_lines(
            reports.customer_spend_range(shoppers, purchases)), result)
    elif report == "spend_by_age_gender":
        first = reports.customer_spend_demographics(shoppers, purchases)
        first.write.mode("errorifexists").parquet(f"{out}/first_pass_table")
        write_lines(reports.customer_spend_demographics_lines(first), f"{out}/first_pass")
        stored = spark.read.parquet(f"{out}/first_pass_table")
        write_lines(reports.spend_by_age_gender_lines(
            reports.spend_by_age_gender_from_spend(stored)), result)
    elif report == "least_active_customers":
        write_lines(reports.delimited_lines(reports.least_active_customers(shoppers, purchases),
                                            ["name", "num_trans"]), result)
    elif report == "active_customer_profile":
        write_lines(reports.delimited_lines(
            reports.active_customer_profile(shoppers, purchases),
            ["name", "salary", "num_trans", "total_sum", "min_items"]), result)
    elif report == "country_size_extremes":
        write_lines(reports.delimited_lines(
            reports.country_size_extremes(shoppers, low, high),
            ["country_code", "num_customers"]), result)
    else:
        raise ValueError(f"unknown report {report!r}")


def customer_lines_in_age_range_job(spark: SparkSession, source: str, out: str,
                                    lo: int = 20, hi: int = 50) -> None:
    """``file_name<TAB>line`` for customer lines whose age is in range."""
    selected = lr.customer_lines_in_age_range(load_landing(spark, source, "*customers.txt*"), lo, hi)
    write_lines(lr.customer_lines_in_age_range_text(selected), f"{out}/result")


def _points_from(spark: SparkSession, source: str, delivered: bool, out: str | None) -> DataFrame:
    """Points from a Parquet point table, or from delivered point files
    (malformed lines quarantined under ``out``)."""
    if not delivered:
        return spark.read.schema(POINTS).parquet(source)
    lines = load_landing(spark, source, "*points.txt*")
    if out:
        landing.quarantine(lines).where(F.col("kind") == "points") \
            .write.mode("errorifexists").parquet(f"{out}/quarantine")
    return lr.checked_points(lines)


def point_lines(points: DataFrame) -> DataFrame:
    """``x,y<TAB>`` lines."""
    return points.select(F.concat(join_fields(as_text(F.col("x")), as_text(F.col("y"))),
                                  F.lit("\t")).alias("line"))


def distance_outliers_job(spark: SparkSession, source: str, out: str, r: int, k: int,
                          delivered: bool = False) -> None:
    """Rows with fewer than ``k`` other rows within ``r``, as ``x,y<TAB>``."""
    outliers = spatial.distance_outliers(_points_from(spark, source, delivered, out), r, k)
    write_lines(point_lines(outliers), f"{out}/result")


def kmeans_job(spark: SparkSession, source: str, seed_file: str, prefix: str,
               max_rounds: int = 6, tol: float = 0.1,
               delivered: bool = False) -> list[clustering.Centroid]:
    """k-means from a centroid seed file; resumable.

    Round states go to ``<prefix>/rounds`` as they are produced; running the
    job again with the same prefix resumes after the last saved round.  The
    final centroids are written as ``cx,cy<TAB>`` lines to
    ``<prefix>/result`` and as a centroid file to ``<prefix>/centroids``.
    """
    points = _points_from(spark, source, delivered, f"{prefix}/input" if delivered else None)
    seeds = read_centroid_file(spark, seed_file)
    run = clustering.kmeans(points, seeds, max_rounds, tol, state_dir=f"{prefix}/rounds")
    final = spark.createDataFrame(run.centroids, "centroid_id int, cx double, cy double")
    lines = final.select("centroid_id", F.concat(
        join_fields(F.col("cx").cast("string"), F.col("cy").cast("string")),
        F.lit("\t")).alias("line"))
    lines.repartition(1).sortWithinPartitions("centroid_id").select("line") \
        .write.mode("overwrite").text(f"{prefix}/result")
    write_centroid_file(final, f"{prefix}/centroids")
    return run.centroids


def generate_transactions_job(spark: SparkSession, counts_path: str, out: str,
                              seed: int = 0) -> None:
    """Transactions for a Parquet count table, as fixed-format lines."""
    counts = spark.read.parquet(counts_path)
    write_lines(generate.transaction_lines(generate.generate_transactions(counts, seed)),
                f"{out}/result")


def ingest_job(spark: SparkSession, source: str, out: str) -> None:
    """Batch ingest: one typed table per kind and the quarantine."""
    lines = load_landing(spark, source)
    for kind in ("customers", "transactions", "points"):
        landing.well_formed_rows(lines, kind).write.mode("errorifexists").parquet(f"{out}/{kind}")
    landing.quarantine(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")


def strict_load_job(spark: SparkSession, source: str, kind: str, out: str) -> None:
    """Typed table of one kind, or a failed job naming a malformed line."""
    landing.load_strict(load_landing(spark, source, f"*{kind}.txt*"), kind).write.mode("errorifexists") \
        .parquet(f"{out}/{kind}")
