"""Generic relational steps."""

from decimal import Decimal

from ledgerpoint.operators import relational as rel


def _df(spark):
    # Made-up rows with a NULL key, a NULL value and a tie at the minimum.
    return spark.createDataFrame(
        [(1, Decimal("5.00")), (1, Decimal("7.00")), (2, Decimal("5.00")), (None, Decimal("1.00")),
         (3, None)], "k long, v decimal(12,2)")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x) for x in t))


def test_filters_and_minimum(spark):
    df = _df(spark)
    assert _rows(rel.filter_between(df, "v", 5, 6)) == [(1, Decimal("5.00")), (2, Decimal("5.00"))]
    assert _rows(rel.filter_outside_band(df, "v", 1, 7)) == [(1, Decimal("7.00")), (None, Decimal("1.00"))]
    assert _rows(rel.filter_equal_to_min(df.where("k is not null"), "v")) == \
        [(1, Decimal("5.00")), (2, Decimal("5.00"))]


def test_counts_and_key_sets(spark):
    df = _df(spark)
    assert _rows(rel.group_count(df, "k", counted="k")) == [(1, 2), (2, 1), (3, 1), (None, 0)]
    keys = spark.createDataFrame([(1,), (4,)], "k long")
    assert _rows(rel.rows_with_key_in(df, keys, "k")) == [(1, Decimal("5.00")), (1, Decimal("7.00"))]
    assert [r.k for r in rel.rows_with_key_not_in(df, keys, "k").orderBy("k").collect()] == [None, 2, 3]
