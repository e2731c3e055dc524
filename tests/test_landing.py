"""Delivered-line parsing, checks and file-based reports."""

import pytest
from pyspark.sql import functions as F

from ledgerpoint.plans import landing_reports as lr
from ledgerpoint.sources import landing

SQL_CHECKED = [
    "parse_customer_lines", "parse_transaction_lines", "parse_point_lines",
    "select_lines_by_file_name", "customer_lines_in_age_range", "landing_file_summary",
    "customer_age_lookup", "duplicate_customer_lines", "customer_totals_from_files",
    "customer_profile_from_files", "customer_spend_range_from_files",
    "spend_by_age_gender_from_files", "least_active_customers_from_files",
    "active_customer_profile_from_files", "country_size_extremes_from_files",
]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_line_rules_on_odd_cases(spark):
    # Made-up delivered lines covering each malformation the checks know.
    p = "landing/batch-00001/customers.txt"
    rows = [
        (p, 1, "\ufeffcust_id,name,age,gender,country_code,salary"),
        (p, 2, "00001,ann,33,male,7,938.00"),
        (p, 3, "00002,bob,+33,male,7,938.00"),
        (p, 4, "00003,cyd,33,male,7,1e3"),
        (p, 5, ""),
        (p, 6, "00004,\"dee, jr\",29,female,6,9043.00"),
        (p, 7, "00005,eli,44,male,2,9077.5\r"),
        (p, 8, "00006,fay,44,male,2,9077.5\r\r"),
        (p, 9, "123456789012345678901,gus,44,male,2,1.00"),
        (p, 10, "00007,,44,,2,12345678901.00"),
        (p, 11, "00008, hal,44,male,2, 5"),
        (p, 12, "00009,ivy,44,male,2,-0.01"),
    ]
    lines = _lines(spark, rows)
    bad = {r.line_no for r in landing.quarantine(lines).collect()}
    assert bad == {1, 3, 4, 5, 6, 8, 9, 10, 11}
    parsed = {r.line_no: r for r in landing.parse_kind(lines, "customers").collect()}
    assert len(parsed) == 12
    assert parsed[3].age is None and parsed[3].name == "bob"
    assert parsed[7].salary is not None and str(parsed[7].salary) == "9077.50"
    assert parsed[8].salary is None
    assert parsed[9].cust_id is None
    assert parsed[10].name is None and parsed[10].salary is None
    assert parsed[11].name == " hal" and parsed[11].salary is None
    assert parsed[5].cust_id is None and parsed[5].name is None


def test_strict_load_fails_naming_the_line(spark):
    # Made-up lines: the second point line is malformed.
    lines = _lines(spark, [("d/points.txt", 1, "1,2"), ("d/points.txt", 2, "3;4")])
    with pytest.raises(Exception, match="d/points.txt:2"):
        landing.load_strict(lines, "points").collect()
    good = _lines(spark, [("d/points.txt", 1, "1,2"), ("d/points.txt", 2, "-3,4\r")])
    assert sorted(tuple(r) for r in landing.load_strict(good, "points").collect()) == \
        [("d/points.txt", 1, 1, 2), ("d/points.txt", 2, -3, 4)]


def test_strict_load_gives_no_row_before_the_whole_check(spark):
    # Made-up lines: the only malformed one comes last.
    lines = _lines(spark, [("d/points.txt", i, "1,2") for i in range(1, 100)] + [("d/points.txt", 100, "x")])
    with pytest.raises(Exception, match="d/points.txt:100"):
        landing.load_strict(lines.repartition(4), "points").limit(5).collect()


def test_delivered_amounts_have_ten_digits_at_most(spark):
    # Made-up customer lines.
    lines = _lines(spark, [("customers.txt", 1, "1,a,20,m,1,000000000012.50"), ("customers.txt", 2, "2,b,20,m,1,0000000012.50")])
    assert [r.line_no for r in landing.quarantine(lines).collect()] == [1]
    assert [str(r.salary) for r in landing.parse_kind(lines, "customers").collect()] == ["12.50", "12.50"]


def test_strict_load_refuses_delivered_data(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/landing_lines.parquet")
    with pytest.raises(Exception, match="malformed customers line"):
        landing.load_strict(lines, "customers").count()


def test_select_lines_by_name_is_case_sensitive(spark):
    lines = _lines(spark, [("customers.txt.d/CUSTOMERS.txt", 1, "a"),
                           ("x/customers.txt.bak", 1, "b"), ("x/customers.txt", 1, "c")])
    got = sorted(r.line for r in landing.select_lines_by_file_name(lines, "customers.txt").collect())
    assert got == ["b", "c"]


def test_summary_counts_add_up(spark, sf_mid):
    lines = spark.read.parquet(f"{sf_mid}/landing_lines.parquet")
    summary = lr.landing_file_summary(lines)
    total = summary.agg(F.sum("lines")).first()[0]
    assert total == lines.count()
    assert summary.agg(F.sum("malformed")).first()[0] == landing.quarantine(lines).count()
