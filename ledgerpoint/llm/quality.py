"""Quality classifier: boosted trees over statistics of a document's text."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerpoint.llm.boosting import BoostedTrees, fit
from ledgerpoint.sources.tables import read_table

# Labelled documents that the trees are fitted to, at most.
SAMPLE_ROWS = 20_000
# A document is kept when its score reaches this value.
ACCEPTED_SCORE = 0.3

# Byte values whose shares of a text are features.
BYTE_GROUPS = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t",
    "line end": b"\n\r",
    "stop": b".,;:",
    "mark": b"!?",
    "bracket": b"()[]{}<>",
    "bar": b"|\\/_=+-",
    "sign": b"#$%&*@^~",
    "quote": b"\"'`",
    "beyond ASCII": bytes(range(128, 256)),
}
_GROUP_OF = np.zeros((256, len(BYTE_GROUPS)))
for _column, _members in enumerate(BYTE_GROUPS.values()):
    _GROUP_OF[list(_members), _column] = 1


def held_out(doc_id: Column) -> Column:
    """Every fifth id, picked by a checksum; its label is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Learn ``labels.quality`` (0 or 1) from the texts of a bounded sample of labelled documents."""
    # The sample has a fixed number of ids at most, so it can be sent to every task.
    sample = (labels.where("quality IN (0, 1)").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    known = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id")
             .mapInArrow(_measure_batches, "label int, features array<float>").toPandas())
    return fit(np.array(known["features"].tolist(), dtype=np.float32), known["label"].to_numpy())


def quality_scores(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Score every document for quality, as learnt from ``labels.quality``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``quality``.  Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and
    ``predicted`` (1 from ``ACCEPTED_SCORE`` on).  Accuracy can be measured on the
    held-out documents.  NULL and empty texts have statistics of zero and get a
    score like any other text.  Without labels every score is one half.
    """
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        _score(fit_quality(docs, labels, sample_rows))(F.col("text").cast("binary")).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int")))


def keep_accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text the classifier accepts, with all their columns."""
    score = _score(fit_quality(docs, labels))
    return docs.where(score(F.col("text").cast("binary")) >= ACCEPTED_SCORE)


def _score(trees: BoostedTrees) -> Callable[[Column], Column]:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        rows = np.array([text_statistics(text) for text in texts], dtype=np.float32)
        return pd.Series(trees.probability(rows) if len(rows) else [], dtype="float64")

    return score


def text_statistics(text: bytes | None) -> list[float]:
    """Length, shares of byte groups, and how varied words and lines are."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    size = max(1, len(text))
    shares = counts[counts > 0] / size
    words, lines = text.split(), text.split(b"\n")
    many = max(1, len(words))
    distinct = set(words)
    triples = set(zip(words, words[1:], words[2:]))
    return [
        np.log1p(len(text)), np.log1p(len(words)), len(text) / many,
        float(-(shares * np.log2(shares)).sum()),
        len(distinct) / many,
        len(triples) / max(1, len(words) - 2),
        sum(map(eq, words, words[1:])) / many,
        max(map(len, words), default=0),
        len(set(lines)) / len(lines), many / len(lines),
        *(counts @ _GROUP_OF / size),
        *(counts @ _GROUP_OF / many),
    ]


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(text.as_py()) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()),
                                          pa.array(rows, pa.list_(pa.float32()))], ["label", "features"])


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labels of the same folder."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
