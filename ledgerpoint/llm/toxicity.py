"""Toxicity severity by cumulative-link ordinal regression on words and parts of words.

A document has a severity grade: 0 clean, 1 mild, 2 severe.  One weight vector
over sparse text features is shared by all grades, and each step between two
grades has its own threshold: P(grade > k) = sigmoid(w x - threshold k).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerpoint.sources.tables import read_table

# Labelled documents that the model is fitted to, at most, of each kind.
TOXIC_SAMPLE = 3_000
CLEAN_SAMPLE = 6_000
# Features are whole words, and runs of this many characters within a word, its borders marked.
PART_LENGTHS = (4, 5, 6)
# A feature occurs in this many different toxic texts of the sample at least, and is
# this many times as common there as among clean ones.  The number is fixed, so that
# languages with a small share of the documents have features too.
FEATURE_TEXTS, FEATURE_LIFT = 3, 30
CACHED_WORDS = 400_000


@dataclass(frozen=True)
class SeverityModel:
    """Index and weight of each feature, and the threshold of each step between grades."""

    index: dict[str, int]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, rows: list[np.ndarray]) -> np.ndarray:
        """P(grade > k) per row of feature numbers and step k."""
        total = np.array([self.weights[row].sum() for row in rows], dtype=np.float64)
        return _sigmoid(total[:, None] - self.thresholds)


class WordParts(dict):
    """Feature numbers found in each word, computed once per task."""

    def __init__(self, index: dict[str, int]):
        super().__init__()
        self.index = index

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = tuple({self.index[part] for part in word_parts(word) if part in self.index})
        return found

    def of_text(self, text: str | None) -> np.ndarray:
        found = set()
        for parts in filter(None, map(self.__getitem__, set((text or "").lower().split()))):
            found.update(parts, (0,))
        return np.array(sorted(found), dtype=np.int64)


def word_parts(word: str) -> list[str]:
    """The word itself and its parts."""
    word = f"<{word.strip('.,;:!?&%$#*|()')}>"
    parts = [word[i:i + n] for n in PART_LENGTHS for i in range(len(word) - n + 1)]
    return [word, *parts] if len(word) > 2 else parts


def toxicity(docs: DataFrame, labels: DataFrame, toxic_sample: int = TOXIC_SAMPLE,
             clean_sample: int = CLEAN_SAMPLE) -> DataFrame:
    """Expected severity of every document, as learnt from ``labels.toxic``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``toxic`` (0 or 1).  Returns ``doc_id``, ``severity`` (0 to 2, the expected
    grade), ``p_toxic`` (chance of grade 1 or 2) and ``toxic`` (true from one
    half on).  The whole text counts.  NULL and empty texts are clean.  Without
    toxic labels there is nothing to learn and every document is clean.
    """
    model = fit_severity(docs, labels, toxic_sample, clean_sample)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = WordParts(model.index)
        for batch in batches:
            rows = [parts.of_text(text.as_py()) for text in batch.column("text")]
            above = model.above(rows)
            seen = np.array([len(row) > 0 for row in rows], dtype=bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(above.sum(axis=1) * seen),
                 pa.array(above[:, 0] * seen)], ["doc_id", "severity", "p_toxic"])

    return (docs.select("doc_id", "text").mapInArrow(score, "doc_id long, severity double, p_toxic double")
            .withColumn("toxic", F.col("p_toxic") >= 0.5))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that aren't toxic, with all their columns."""
    model = fit_severity(docs, labels, TOXIC_SAMPLE, CLEAN_SAMPLE)

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        parts = WordParts(model.index)
        rows = [parts.of_text(text) for text in texts]
        return pd.Series([not len(row) or above[0] < 0.5 for row, above in zip(rows, model.above(rows))], dtype=bool)

    return docs.where(clean("text"))


def fit_severity(docs: DataFrame, labels: DataFrame, toxic_sample: int, clean_sample: int) -> SeverityModel:
    """Choose features and fit the model on a bounded sample of labelled documents.

    The sample holds a larger share of the toxic labels than of the clean ones where there are
    many of both.  The thresholds are raised by as much, so that chances fit all labels.
    """
    known = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("is_toxic"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = (known.where("is_toxic = 1").orderBy(*order).limit(toxic_sample)
              .unionByName(known.where("is_toxic = 0").orderBy(*order).limit(clean_sample)))
    labelled = dict(known.groupBy("is_toxic").count().collect())
    rarer = np.log(max(1.0, labelled.get(0, 0) / clean_sample) / max(1.0, labelled.get(1, 0) / toxic_sample))
    # The sample has a fixed number of ids at most, so it can be sent to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    # Copies of a text count once.
    texts = texts.groupBy("text").agg(F.max("is_toxic").alias("is_toxic")).cache()
    totals = dict(texts.groupBy("is_toxic").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counts = (texts.mapInArrow(_count_parts, "part string, toxic long, clean long")
              .groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    marked = (counts.where(F.col("toxic") >= FEATURE_TEXTS)
              .where(F.col("toxic") * clean >= FEATURE_LIFT * F.col("clean") * toxic)
              .orderBy(F.desc("toxic"), "part").select("part").collect())
    # Feature 0 says that a text has any marked part at all.
    index = {row.part: i for i, row in enumerate(marked, start=1)}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = WordParts(index)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            hits = [sum(1 for word in set(text.lower().split()) if parts[word]) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("is_toxic").cast(pa.int32()), pa.array(hits, pa.int64()),
                 pa.array([parts.of_text(text) for text in texts], pa.list_(pa.int64()))],
                ["is_toxic", "hits", "features"])

    rows = texts.mapInArrow(describe, "is_toxic int, hits long, features array<long>").toPandas()
    texts.unpersist()
    grades = severity_grades(rows["is_toxic"].to_numpy(), rows["hits"].to_numpy())
    weights, thresholds = fit_ordinal([np.asarray(x, dtype=np.int64) for x in rows["features"]], grades, len(index) + 1)
    return SeverityModel(index, weights, thresholds + rarer)


def severity_grades(toxic: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """0 for clean documents, 1 for toxic ones, 2 for those with more marked words than most toxic ones."""
    usual = np.median(hits[toxic == 1]) if (toxic == 1).any() else 0
    return np.where(toxic == 1, 1 + (hits > usual), 0)


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, features: int,
                penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and two ordered thresholds that maximise the likelihood of ``grades`` (0, 1, 2).

    The second threshold is the first plus a positive gap.
    """
    if not len(grades) or not features:
        return np.zeros(features), np.array([np.inf, np.inf])
    columns = np.concatenate(rows)
    owners = np.repeat(np.arange(len(rows)), [len(row) for row in rows])

    def loss(point: np.ndarray) -> tuple[float, np.ndarray]:
        total = np.bincount(owners, point[columns], len(rows))
        gap = np.exp(min(point[-1], 50.0))
        low, high = _sigmoid(point[-2] - total), _sigmoid(point[-2] + gap - total)
        none, every = np.zeros_like(low), np.ones_like(low)
        chance = np.maximum(np.choose(grades, [low, high, every]) - np.choose(grades, [none, low, high]), 1e-12)
        d_low, d_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_low, by_high = np.choose(grades, [d_low, -d_low, none]), np.choose(grades, [none, d_high, -d_high])
        slope = np.empty_like(point)
        slope[:-2] = np.bincount(columns, (by_low + by_high)[owners], features) / len(rows) + penalty * point[:-2]
        slope[-2] = -(by_low + by_high).mean()
        slope[-1] = -by_high.mean() * gap
        return -np.log(chance).mean() + penalty / 2 * (point[:-2] ** 2).sum(), slope

    point = minimize(loss, np.concatenate([np.zeros(features), [1.0, 0.0]]))
    return point[:-2], np.array([point[-2], point[-2] + np.exp(point[-1])])


def minimize(loss: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray, rounds: int = 300,
             memory: int = 10) -> np.ndarray:
    """Limited-memory BFGS: ``loss`` gives the value and the gradient at a point."""
    value, slope = loss(point)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(rounds):
        step, back = slope.copy(), []
        for moved, turned in reversed(past):
            back.append(moved @ step / (moved @ turned))
            step -= back[-1] * turned
        if past:
            moved, turned = past[-1]
            step *= moved @ turned / (turned @ turned)
        for (moved, turned), a in zip(past, reversed(back)):
            step += (a - turned @ step / (moved @ turned)) * moved
        length = 1.0
        while length > 1e-10:
            new_value, new_slope = loss(point - length * step)
            if new_value <= value - 1e-4 * length * (slope @ step):
                break
            length /= 2
        else:
            break
        moved, turned = -length * step, new_slope - slope
        if moved @ turned > 1e-12 * (turned @ turned):
            past = [*past, (moved, turned)][-memory:]
        done = value - new_value < 1e-9
        point, value, slope = point + moved, new_value, new_slope
        if done:
            break
    return point


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents each part of a word occurs."""
    known: dict[str, list[str]] = {}
    for batch in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(batch.column("text"), batch.column("is_toxic").to_pylist()):
            found = set()
            for word in set((text.as_py() or "").lower().split()):
                if word not in known:
                    known[word] = word_parts(word)
                found.update(known[word])
            counts[toxic].update(found)
            if len(known) > CACHED_WORDS // 4:
                known.clear()
        parts = sorted(set(counts[0]) | set(counts[1]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.string()), pa.array([counts[1][part] for part in parts], pa.int64()),
             pa.array([counts[0][part] for part in parts], pa.int64())], ["part", "toxic", "clean"])


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity severity of all documents, learnt from the labels of the same folder."""
    return toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
