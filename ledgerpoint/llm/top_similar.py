"""Exact top-k search by inner product over a bit-sliced index.

Vectors have integer components.  Spark deals the vectors to blocks of bounded
size and the queries to parts of bounded size, and each task compares one block
with one part:

1. The block's components are quantised to a few bits.  Bit ``j`` of component
   ``d`` over all rows is one bitmap, a slice.
2. A query's coarse score is a weighted sum of components.  It is added up on
   whole bitmaps with carry-save adders, which gives the score's own slices.
3. Walking these from the most significant one down finds the k best coarse
   scores, and from the known error of the coarse score a bound below which no
   row can be among the k best.
4. The few rows above that bound are scored exactly.

The best rows of all blocks are then ranked once per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerpoint.sources.tables import read_table

ROWS_PER_BLOCK = 32_768
QUERIES_PER_PART = 1_024
VALUE_BITS = 7
QUERY_STEP = 100
SCALE = 1024


def top_similar(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k highest inner products of each query with all other vectors.

    Both tables need ``vec_id`` and ``vector`` (array of integers); a query never
    meets the row with its own id.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; of equal scores the smaller ``vec_id`` comes first,
    and fewer rows come back if there are fewer others.  Rows with a NULL id or
    vector take no part, and a shorter vector counts as filled up with zeros.
    Scores must fit 64-bit integers.
    """
    vectors, queries = (df.select("vec_id", "vector").where("vec_id IS NOT NULL AND vector IS NOT NULL")
                        for df in (vectors, queries))
    blocks = -(-vectors.count() // ROWS_PER_BLOCK)
    parts = -(-queries.count() // QUERIES_PER_PART)
    if not blocks or not parts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    spread = lambda n, seed: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    left = vectors.withColumn("block", spread(blocks, 1)).withColumn("part", every(parts))
    right = queries.withColumn("part", spread(parts, 2)).withColumn("block", every(blocks))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        ids, values = _matrix(rows)
        query_ids, weights = _matrix(wanted)
        found = []
        if len(ids) and len(query_ids):
            width = max(values.shape[1], weights.shape[1])
            values, weights = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (values, weights))
            index = BitSlicedIndex(ids, values)
            found = [(np.full(len(near), query_id), near, scores) for query_id, weight in zip(query_ids, weights)
                     for near, scores in [index.best(weight, k, query_id)]]
        columns = [np.concatenate(part) for part in zip(*found)] or [np.empty(0, dtype=np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    best = (left.groupBy("block", "part").cogroup(right.groupBy("block", "part"))
            .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and a (rows, components) array of one group; short vectors end in zeros."""
    vectors = table.column("vector").combine_chunks()
    if isinstance(vectors, pa.ChunkedArray):
        vectors = pa.concat_arrays(vectors.chunks)
    lengths = pa.compute.list_value_length(vectors).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), lengths.max(initial=0)), dtype=np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return table.column("vec_id").to_numpy(), rows


class BitSlicedIndex:
    """Quantised components of a block of vectors as bitmaps over its rows."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.low = values.min(axis=0)
        spread = values.max(axis=0) - self.low
        self.shift = max(0, int(spread.max(initial=0)).bit_length() - VALUE_BITS)
        coarse = (values - self.low) >> self.shift
        self.every = _bitmap(np.ones(len(ids), dtype=bool))
        self.slices = [[_bitmap((coarse[:, d] >> j) & 1 == 1) for j in range(VALUE_BITS)]
                       for d in range(values.shape[1])]

    def best(self, weight: np.ndarray, k: int, own_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than ``own_id``, best first."""
        rows = self._candidates(weight, k + int((self.ids == own_id).sum()))
        rows = rows[self.ids[rows] != own_id]
        scores = self.values[rows] @ weight
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[order]], scores[order]

    def _candidates(self, weight: np.ndarray, k: int) -> np.ndarray:
        """Rows that can be among the k best, a superset of them."""
        if len(self.ids) <= k:
            return np.arange(len(self.ids))
        # A negative weight counts what a component lacks to its maximum.  Then the exact
        # score is a constant, plus the sum times ``unit``, plus an error from 0 to ``slack``.
        size = np.abs(weight)
        total = self._weighted_sum(size, weight < 0)
        unit = 1 << self.shift
        slack = int(size.sum()) * (unit - 1)
        least = self._kth_largest(total, k) - -(-slack // unit)
        return np.flatnonzero(_rows(self._at_least(total, least), len(self.ids)))

    def _weighted_sum(self, weights: np.ndarray, negative: np.ndarray) -> list[np.ndarray]:
        """Slices of the sum of weight times component, by full adders on bitmaps."""
        waiting: dict[int, list[np.ndarray]] = {}
        for d, weight in enumerate(weights.tolist()):
            for j, bitmap in enumerate(self.slices[d]):
                bitmap = self.every & ~bitmap if negative[d] else bitmap
                for place in range(weight.bit_length()):
                    if weight >> place & 1:
                        waiting.setdefault(place + j, []).append(bitmap)
        total: list[np.ndarray] = []
        while waiting:
            column, carried = waiting.pop(len(total), []), []
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                half = a ^ b
                column.insert(0, half ^ c)
                carried.append((a & b) | (half & c))
            if len(column) == 2:
                a, b = column
                column = [a ^ b]
                carried.append(a & b)
            total.append(column[0] if column else np.zeros_like(self.every))
            if carried:
                waiting.setdefault(len(total), []).extend(carried)
        return total

    def _kth_largest(self, total: list[np.ndarray], k: int) -> int:
        """The k-th largest sum, read off the slices from the most significant one down."""
        value, above, equal = 0, 0, self.every
        for place in reversed(range(len(total))):
            ones = equal & total[place]
            count = int(np.bitwise_count(ones).sum())
            if above + count >= k:
                value, equal = value | 1 << place, ones
            else:
                above, equal = above + count, equal & ~total[place]
        return value

    def _at_least(self, total: list[np.ndarray], least: int) -> np.ndarray:
        if least <= 0:
            return self.every
        more, equal = np.zeros_like(self.every), self.every
        for place in reversed(range(len(total))):
            if least >> place & 1:
                equal = equal & total[place]
            else:
                more, equal = more | (equal & total[place]), equal & ~total[place]
        return more | equal


def _bitmap(rows: np.ndarray) -> np.ndarray:
    packed = np.packbits(rows, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)


def _rows(bitmap: np.ndarray, count: int) -> np.ndarray:
    return np.unpackbits(bitmap.view(np.uint8), count=count, bitorder="little")


def run_top_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest vectors of every hundredth embedding, on components scaled to integers.

    A vector that is NULL, or holds a NULL or a number that is not finite, takes no part.
    """
    components = F.col("embedding").cast("array<double>")
    usable = F.forall(components, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read_table(spark, data_dir, "embeddings").where(usable)
               .select("vec_id", F.transform(components, lambda x: F.floor(x * SCALE)).alias("vector")))
    return top_similar(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
