"""Whole jobs from delivered files or tables to text output."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerpoint.__main__ import main
from ledgerpoint.plans import jobs, points as pp, reports
from ledgerpoint.plans import landing_reports as lr
from ledgerpoint.sources import landing
from ledgerpoint.sources.centroid_files import write_centroid_file
from tests.helpers import assert_same_rows, spark_rows


def _text(spark, path):
    return sorted(r.value for r in spark.read.text(path).collect())


@pytest.fixture(scope="module")
def delivered(spark, odd_dir, tmp_path_factory):
    """The odd landing table written out as real text files."""
    root = str(tmp_path_factory.mktemp("delivered"))
    table = spark.read.parquet(f"{odd_dir}/landing_lines.parquet").toPandas()
    for path, group in table.groupby("file_path"):
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        lines = list(group.sort_values("line_no")["line"])
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    return root


def test_report_job_writes_key_value_lines(spark, odd_dir, scratch):
    out = os.path.join(scratch, "profile")
    jobs.customer_report_job(spark, f"{odd_dir}/shoppers.parquet", f"{odd_dir}/purchases.parquet",
                             out, "customer_profile")
    assert _text(spark, f"{out}/result") == sorted(
        r.line for r in reports.run_customer_profile_text(spark, odd_dir).collect())


def test_two_pass_report_keeps_its_first_pass(spark, odd_dir, scratch):
    out = os.path.join(scratch, "bands")
    jobs.customer_report_job(spark, f"{odd_dir}/shoppers.parquet", f"{odd_dir}/purchases.parquet",
                             out, "spend_by_age_gender")
    first = _text(spark, f"{out}/first_pass")
    assert len(first) == spark.read.parquet(f"{odd_dir}/shoppers.parquet").count()
    result = _text(spark, f"{out}/result")
    expected = reports.run_spend_by_age_gender(spark, odd_dir)
    assert len(result) == expected.count()
    assert all(line.startswith('"') and "\t," in line for line in result)


def test_jobs_from_text_files_match_table_queries(spark, odd_dir, delivered, scratch):
    table = f"{odd_dir}/landing_lines.parquet"
    for report in ["customer_totals", "least_active_customers", "country_size_extremes"]:
        a, b = os.path.join(scratch, report + "-t"), os.path.join(scratch, report + "-f")
        jobs.customer_report_from_files_job(spark, table, a, report)
        jobs.customer_report_from_files_job(spark, os.path.join(delivered, "landing"), b, report)
        assert _text(spark, f"{a}/result") == _text(spark, f"{b}/result")
    got = _text(spark, os.path.join(scratch, "customer_totals-t", "result"))
    want = sorted(r.line for r in reports.customer_totals_lines(
        lr.customer_totals_from_files(spark.read.parquet(table))).collect())
    assert got == want
    quarantined = spark.read.parquet(os.path.join(scratch, "customer_totals-f", "quarantine"))
    assert quarantined.count() == landing.quarantine(spark.read.parquet(table)).where("kind <> 'points'").count()


def test_outlier_and_kmeans_jobs(spark, odd_dir, scratch):
    out = os.path.join(scratch, "outliers")
    jobs.distance_outliers_job(spark, f"{odd_dir}/plane_points.parquet", out, 25, 3)
    expected = pp.run_distance_outliers(spark, odd_dir, 25, 3)
    assert len(_text(spark, f"{out}/result")) == expected.count()
    seeds = pp.seeds_of(spark.read.parquet(f"{odd_dir}/seed_centroids.parquet"), 1)
    seed_file = os.path.join(scratch, "seeds")
    write_centroid_file(seeds, seed_file)
    prefix = os.path.join(scratch, "kmeans")
    jobs.kmeans_job(spark, f"{odd_dir}/plane_points.parquet", seed_file, prefix, max_rounds=2)
    final = jobs.kmeans_job(spark, f"{odd_dir}/plane_points.parquet", seed_file, prefix)
    direct = sorted(tuple(r) for r in pp.run_kmeans_from_seeds(spark, odd_dir, 1).collect())
    assert final == direct
    assert len(_text(spark, f"{prefix}/result")) == len(direct)


def test_kmeans_from_delivered_points(spark, odd_dir, delivered, scratch):
    seeds = pp.seeds_of(spark.read.parquet(f"{odd_dir}/seed_centroids.parquet"), 1)
    seed_file = os.path.join(scratch, "seeds")
    write_centroid_file(seeds, seed_file)
    prefix = os.path.join(scratch, "kmeans-files")
    final = jobs.kmeans_job(spark, os.path.join(delivered, "landing"), seed_file, prefix,
                            delivered=True)
    table = f"{odd_dir}/landing_lines.parquet"
    points = lr.checked_points(spark.read.parquet(table))
    direct = sorted(tuple(r) for r in pp.kmeans_from_seeds(points, seeds).collect())
    assert final == direct


def test_strict_load_job_writes_nothing_on_failure(spark, odd_dir, scratch):
    out = os.path.join(scratch, "strict")
    with pytest.raises(Exception, match="malformed points line"):
        jobs.strict_load_job(spark, f"{odd_dir}/landing_lines.parquet", "points", out)
    assert not os.path.exists(os.path.join(out, "points", "_SUCCESS"))
    assert not [f for f in os.listdir(os.path.join(out, "points"))
                if f.startswith("part-")] if os.path.exists(os.path.join(out, "points")) else True


def test_generate_and_ingest_jobs(spark, odd_dir, scratch):
    out = os.path.join(scratch, "gen")
    jobs.generate_transactions_job(spark, f"{odd_dir}/purchase_counts.parquet", out, seed=3)
    counts = spark.read.parquet(f"{odd_dir}/purchase_counts.parquet")
    total = counts.where("num_trans > 0").agg(F.sum("num_trans")).first()[0]
    assert len(_text(spark, f"{out}/result")) == total
    ingest = os.path.join(scratch, "ingest")
    jobs.ingest_job(spark, f"{odd_dir}/landing_lines.parquet", ingest)
    lines = spark.read.parquet(f"{odd_dir}/landing_lines.parquet")
    assert_same_rows(spark.read.parquet(f"{ingest}/points"),
                     spark_rows(landing.well_formed_rows(lines, "points")))


@pytest.fixture()
def two_customers(scratch):
    """Made-up delivered files: two customers, one malformed line, a mark at the start of the purchases."""
    folder = os.path.join(scratch, "in", "batch-1")
    os.makedirs(folder)
    files = {
        "customers.txt": "00001,ann,25,female,1,100.00\n00002,bob,60,male,2,50.50\n00003,cy,x,male,1,1.00\n",
        "transactions.txt": "\ufeff000000009,00001,99.00,9,lost\n000000001,00001,10.00,2,aa\n"
                            "000000002,00001,-5.50,1,bb\n000000003,00002,7.00,3,cc",
        "points.txt": "0,0\n0,1\n1,0\n50,50\n50,x\n",
        "notes.log": "free text\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return os.path.join(scratch, "in")


@pytest.mark.parametrize("report, expected", [
    ("customer_spend_range", ["1\t1,-5.50,10.00", "2\t2,7.00,7.00"]),
    ("customer_totals", ["1\tann,2,4.50", "2\tbob,1,7.00"]),
    ("active_customer_profile", ["ann,100.00,3,103.50,1", "bob,50.50,1,7.00,3"]),
    ("least_active_customers", ["bob,1"]),
])
def test_report_text_from_the_command_line(spark, two_customers, scratch, report, expected):
    # The last two reports parse leniently, so the marked line counts as a purchase without an id.
    out = os.path.join(scratch, "out")
    main(["report-from-files", "--report", report, "--landing", two_customers, "--out", out])
    assert _text(spark, f"{out}/result") == expected


def test_skipped_lines_and_marked_first_line_are_kept_apart(spark, two_customers, scratch):
    out = os.path.join(scratch, "out")
    main(["report-from-files", "--report", "customer_totals", "--landing", two_customers, "--out", out])
    assert sorted((r.kind, r.line_no, r.line[:6]) for r in spark.read.parquet(f"{out}/quarantine").collect()) == [
        ("customers", 3, "00003,"), ("transactions", 1, "\ufeff00000")]


def test_age_range_and_outlier_text(spark, two_customers, scratch):
    main(["age-range-lines", "--landing", two_customers, "--out", f"{scratch}/ages"])
    assert _text(spark, f"{scratch}/ages/result") == ["customers.txt\t00001,ann,25,female,1,100.00"]
    main(["outliers", "--points", two_customers, "--delivered", "--r", "2", "--k", "2", "--out", f"{scratch}/far"])
    assert _text(spark, f"{scratch}/far/result") == ["50,50\t"]


def test_text_reader_opens_only_the_named_files(spark, two_customers):
    lines = jobs.load_landing(spark, two_customers, "*customers.txt*")
    assert {os.path.basename(path) for path in lines.inputFiles()} == {"customers.txt"}
