"""Delivered files written out and read back, and customer data as of a delivery."""

import os

import pytest

from ledgerpoint.operators import generate
from ledgerpoint.plans import generation, landing_reports
from ledgerpoint.sources import landing

LINES = "file_path string, line_no long, line string"


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_delivered_files_come_back_unchanged(spark, request, scratch, which):
    lines = spark.read.parquet(f"{request.getfixturevalue(which)}/landing_lines.parquet").repartition(7)
    found = landing_reports.landing_text_round_trip(lines, f"{scratch}/files")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, lines.select("file_path", "line_no", "line").collect()))
    folders = [name for name in os.listdir(f"{scratch}/files") if name.startswith("file=")]
    assert len(folders) == lines.select("file_path").distinct().count()
    assert all(sum(part.endswith(".txt") for part in os.listdir(f"{scratch}/files/{name}")) == 1 for name in folders)


def test_odd_names_and_lines_come_back(spark, scratch):
    # File names and lines made up to hold everything that escapes, joins or ends text elsewhere.
    names = ["a/b.txt", "a b+c%20=&?#'\"\\.txt", "é漢😀/ü.txt", "a:b*c|{d}[e]^~`", "+%2B"]
    texts = ["", " ", "\r", "x\ry\r", "﻿mark", "﻿", '"quoted, text"', "\t", "é漢😀", "\x01", "same", "same", ""]
    rows = [(name, number, line) for i, name in enumerate(names) for number, line in enumerate(texts[i:] + texts[:i], 1)]
    found = landing_reports.landing_text_round_trip(spark.createDataFrame(rows, LINES), f"{scratch}/files")
    assert sorted(map(tuple, found.collect())) == sorted(rows)


def test_lines_of_a_large_file_keep_their_order(spark, scratch):
    rows = spark.range(200_000, numPartitions=9).selectExpr("'big/transactions.txt' AS file_path", "id + 1 AS line_no", "repeat(id, 5) AS line")
    found = landing_reports.landing_text_round_trip(rows.repartition(9), f"{scratch}/files")
    assert found.exceptAll(rows).isEmpty() and found.count() == 200_000


def test_transactions_come_back_from_text_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(generation, "LINES_PER_FILE", 40)
    counts = spark.createDataFrame([(7, 100), (123_456, 30), (3, 0), (9, None)], "cust_id long, num_trans int")
    made = generate.generate_transactions(counts, seed=5)
    found = generation.transaction_lines_round_trip(made, f"{scratch}/files")
    assert found.columns == ["trans_id", "cust_id", "total", "num_items", "description", "line"]
    assert sorted(map(tuple, found.drop("line").collect())) == sorted(map(tuple, made.collect()))
    assert {r.line for r in found.collect()} == {r.line for r in generate.transaction_lines(made).collect()}
    assert len([name for name in os.listdir(f"{scratch}/files") if name.startswith("file=")]) == 4


def expected_customers(lines):
    """For every transaction line, the customer line found by going through all of them."""
    rows = {}
    for name, kind in (("customers.txt", "customers"), ("transactions.txt", "transactions")):
        picked = lines.where(f"element_at(split(file_path, '/'), -1) = '{name}'")
        rows[kind] = [(r.file_path[:len(r.file_path) - len(name)], r) for r in landing.well_formed_rows(picked, kind).collect()]
    by_id = {}
    for place, c in rows["customers"]:
        by_id.setdefault(c.cust_id, []).append((place, c.line_no, c))
    found = []
    for place, t in rows["transactions"]:
        c = max((entry for entry in by_id.get(t.cust_id, []) if entry[0] <= place), default=(None, None, None), key=lambda entry: entry[:2])[2]
        found.append((t.file_path, t.line_no, t.trans_id, t.cust_id, t.total, t.num_items,
                      *((c.file_path, c.line_no, c.name, c.age, c.gender, c.country_code, c.salary) if c else (None,) * 7)))
    return sorted(found, key=lambda row: row[:2])


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_customer_data_at_delivery_equals_a_plain_search(spark, request, which):
    lines = spark.read.parquet(f"{request.getfixturevalue(which)}/landing_lines.parquet")
    found = sorted(map(tuple, landing_reports.transactions_with_customer_at_delivery(lines).collect()), key=lambda row: row[:2])
    assert found and found == expected_customers(lines)


def test_later_deliveries_change_nothing_before_them(spark):
    rows = [("d/1/transactions.txt", 1, "000000001,00001,5.00,1,x"), ("d/1/transactions.txt", 2, "000000002,00002,5.00,1,x"),
            ("d/2/customers.txt", 1, "00001,old,20,,1,10.00"), ("d/2/customers.txt", 2, "00001,new,21,m,1,10.00"),
            ("d/2/transactions.txt", 1, "000000003,1,5.00,1,x"), ("d/3/transactions.txt", 1, "000000004,00001,5.00,1,x"),
            ("d/3/customers.txt.bak", 1, "00001,other,30,m,1,10.00")]
    later = [("d/4/customers.txt", 1, "00001,last,40,m,1,10.00"), ("d/4/transactions.txt", 1, "000000005,00001,5.00,1,x")]
    names = lambda given: {r.trans_id: r.name for r in landing_reports.transactions_with_customer_at_delivery(
        spark.createDataFrame(given, LINES)).collect()}
    assert names(rows) == {1: None, 2: None, 3: "new", 4: "new"}
    assert names(rows + later) == {**names(rows), 5: "last"}
