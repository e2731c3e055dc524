"""Customer reports checked against their reference SQL and small goldens."""

from decimal import Decimal

import pytest

from ledgerpoint.plans import landing_reports, reports
from ledgerpoint.plans.sql import reference_sql
from tests.helpers import assert_same_rows, sql_rows

SQL_CHECKED = [
    "customers_in_age_range", "customer_totals", "customer_profile",
    "customer_spend_range", "customer_spend_demographics", "spend_by_age_gender",
    "least_active_customers", "active_customer_profile", "country_size_extremes",
    "orphan_purchases", "idle_customers", "repeated_purchases",
    "transaction_counts_from_purchases",
]


@pytest.mark.parametrize("name", SQL_CHECKED)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_report_matches_reference_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    df = getattr(reports, f"run_{name}")(spark, data_dir)
    assert_same_rows(df, sql_rows(data_dir, reference_sql(name)))


def _golden(spark):
    # Made-up shoppers and purchases: customer 4 buys nothing, customer 9 is
    # unknown, two customers share a name, one purchase has no customer.
    shoppers = spark.createDataFrame([
        (1, "ann", 19, "female", 1, Decimal("100.00")),
        (2, "bob", 20, "male", 1, Decimal("2500.00")),
        (3, "cyd", 50, "female", 2, Decimal("10000.00")),
        (4, "dee", 51, "female", 2, Decimal("700.00")),
        (5, "eli", 70, "male", 3, Decimal("900.00")),
        (6, "bob", 60, "male", 1, Decimal("300.00")),
    ], "cust_id long, name string, age int, gender string, country_code int, salary decimal(12,2)")
    purchases = spark.createDataFrame([
        (1, 1, Decimal("10.00"), 3, "a"), (2, 1, Decimal("30.00"), 1, "b"),
        (3, 2, Decimal("1000.00"), 10, "c"), (4, 3, Decimal("20.00"), 2, "d"),
        (5, 3, Decimal("40.00"), 5, "e"), (6, 3, Decimal("60.00"), 4, "f"),
        (7, 5, Decimal("15.00"), 6, "g"), (8, 5, Decimal("25.00"), 7, "h"),
        (9, 6, Decimal("500.00"), 8, "i"), (10, 9, Decimal("77.00"), 9, "j"),
    ], "trans_id long, cust_id long, total decimal(12,2), num_items int, description string")
    return shoppers, purchases


def test_profile_golden(spark):
    shoppers, purchases = _golden(spark)
    got = reports.customer_profile(shoppers, purchases)
    assert_same_rows(got, [
        (1, "ann", Decimal("100.00"), 2, Decimal("40.00"), 1),
        (2, "bob", Decimal("2500.00"), 1, Decimal("1000.00"), 10),
        (3, "cyd", Decimal("10000.00"), 3, Decimal("120.00"), 2),
        (4, "dee", Decimal("700.00"), 0, Decimal("0.00"), 0),
        (5, "eli", Decimal("900.00"), 2, Decimal("40.00"), 6),
        (6, "bob", Decimal("300.00"), 1, Decimal("500.00"), 8),
        (9, None, None, 1, Decimal("77.00"), 9),
    ])


def test_spend_by_age_gender_golden(spark):
    shoppers, purchases = _golden(spark)
    got = reports.spend_by_age_gender(shoppers, purchases)
    assert_same_rows(got, [
        ("[10,20)", "female", Decimal("40.00"), Decimal("40.00"), 40.0),
        ("[20,30)", "male", Decimal("1000.00"), Decimal("1000.00"), 1000.0),
        ("[50,60)", "female", Decimal("0.00"), Decimal("120.00"), 60.0),
        ("[60,70]", "male", Decimal("40.00"), Decimal("500.00"), 270.0),
    ])


def test_least_active_and_country_golden(spark):
    shoppers, purchases = _golden(spark)
    assert_same_rows(reports.least_active_customers(shoppers, purchases),
                     [("bob", 1), ("bob", 1)])
    assert_same_rows(reports.country_size_extremes(shoppers, low=1, high=3), [(1, 3), (3, 1)])
    assert_same_rows(reports.customers_in_age_range(shoppers).select("cust_id"), [(2,), (3,)])


def test_least_active_empty_with_null_id(spark):
    shoppers, purchases = _golden(spark)
    with_null = purchases.union(spark.createDataFrame(
        [(11, None, None, None, None)], purchases.schema))
    assert reports.least_active_customers(shoppers, with_null).count() == 0


def test_profile_text_renders_nulls_and_negatives(spark):
    profile = spark.createDataFrame(
        [(None, None, None, 2, Decimal("-5.50"), 0), (7, "a, b", Decimal("1.00"), 1, Decimal("0.00"), 3)],
        "cust_id long, name string, salary decimal(12,2), num_trans long, "
        "total_sum decimal(22,2), min_items int")
    lines = sorted(r.line for r in reports.customer_profile_lines(profile).collect())
    assert lines == ["\t,,2,-5.50,0", "7\ta, b,1.00,1,0.00,3"]


def test_totals_law(spark, sf_mid):
    totals = reports.run_customer_totals(spark, sf_mid)
    n = spark.read.parquet(f"{sf_mid}/purchases.parquet").count()
    assert totals.agg({"num_trans": "sum"}).first()[0] == n


def test_spend_by_country_accounts_for_every_row(spark, odd_dir):
    rows = reports.run_spend_by_country(spark, odd_dir).collect()
    purchases = spark.read.parquet(f"{odd_dir}/purchases.parquet")
    assert len({r.country_code for r in rows}) == len(rows)
    assert sum(r.num_customers for r in rows) == spark.read.parquet(f"{odd_dir}/shoppers.parquet").count()
    assert sum(r.num_purchases for r in rows) == purchases.count()
    assert sum(r.total_spend for r in rows) == purchases.agg({"total": "sum"}).first()[0]


def test_demographics_from_files_are_the_first_pass(spark, sf_small):
    first = landing_reports.run_customer_spend_demographics_from_files(spark, sf_small)
    assert_same_rows(reports.spend_by_age_gender_from_spend(first),
                     [tuple(r) for r in landing_reports.run_spend_by_age_gender_from_files(spark, sf_small).collect()])
