"""Synthetic transaction tables grown from a per-customer count table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerpoint.operators import generate
from ledgerpoint.session import scratch_path
from ledgerpoint.sources import landing, tables
from ledgerpoint.sources.text_files import read_named_files, write_named_files

# Transactions in one delivered file.
LINES_PER_FILE = 1_000_000


def transaction_lines_round_trip(transactions: DataFrame, path: str) -> DataFrame:
    """Deliver transactions as text files below ``path`` and load them back with every check.

    Each file holds a bounded range of ``trans_id``.  Returns the typed fields and the ``line``
    they came from; a malformed line fails the job.
    """
    number = F.floor((F.col("trans_id") - 1) / LINES_PER_FILE).cast("long")
    name = F.format_string("generated/batch-%05d/transactions.txt", number)
    write_named_files(generate.transaction_lines(transactions, name.alias("file_path"), F.col("trans_id").alias("line_no")), path)
    return landing.load_strict(read_named_files(transactions.sparkSession, path), "transactions", with_line=True) \
        .drop("file_path", "line_no")


def run_generate_transactions(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Transactions for the purchase count table of ``data_dir``."""
    return generate.generate_transactions(tables.purchase_counts(spark, data_dir), seed)


def run_transaction_lines_round_trip(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generated transactions for the purchase count table, by way of text files."""
    return transaction_lines_round_trip(run_generate_transactions(spark, data_dir, seed), scratch_path(spark, "transactions"))
