"""Collocations: phrases whose words stand together far more often than by chance.

Two passes over the texts count phrases of one to three words.

1. Each task hashes its phrases and sends their counts to hash partitions.  Each
   partition merges them into one Misra-Gries summary.  With more counters than the
   partition's phrases divided by the least count asked for, no phrase that is frequent
   enough can be lost.  What survives is marked in a bit field of bounded size.
2. Only marked phrases are counted again, exactly and in full.

The bit field may let some rare phrases through, which the exact counts then
drop.  It never holds a frequent one back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerpoint.llm.shingles import POSITION_FACTORS, WordHashes, mix
from ledgerpoint.llm.storage import saved
from ledgerpoint.sources.tables import read_table

LONGEST = 3
LEAST_COUNT = 10
# A phrase goes if this share of it lies within one longer phrase.
WITHIN_PERCENT = 50
BEST_PER_LANG = 2_000
NO_LANG = "und"

# Bytes of text for each hash partition: its summary then has about a million counters.
PARTITION_BYTES = 1 << 25
# Leading bits of a phrase's hash that the summaries tell apart.
KEY_BITS = 32
# The bit field has this many bits for each byte of text, within these bounds (8 KB and 32 MB).
BITS_PER_BYTE, LEAST_BITS, MOST_BITS = 2, 16, 28
# Words that are counted at a time, and bytes that are cut into words at a time.
CHUNK_WORDS, SLICE_BYTES = 2_500_000, 1_000_000

# Lower-cases A-Z, ends pieces at line ends and leaves words parted by spaces.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" b".,;:!?\x0b\x0c\r" b"\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
PIECE_END = b"\n"


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Every phrase of one to ``LONGEST`` words that occurs ``least`` times or more in its language.

    ``docs`` needs ``text`` (NULL counts as empty) and ``lang`` (NULL counts as ``und``).
    Returns ``lang``, ``words`` (their number), ``phrase`` (joined by spaces) and
    ``count``.  Phrases lie within the pieces between punctuation marks and line ends.  The row
    with 0 words and an empty phrase has the number of all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANG)).alias("lang"), F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    frequent = _frequent_bits(texts, size, least)
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, words in _chunks(batches):
            yield from _exact_counts(lang, ids, words, shared.value)

    return (texts.mapInArrow(count, "lang string, words int, phrase binary, count long")
            .groupBy("lang", "words", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("count").alias("count"))
            .where((F.col("count") >= least) | (F.col("words") == 0)))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST_PER_LANG) -> DataFrame:
    """The ``best`` phrases of two or more words in each language, by how much they hold together.

    A phrase that occurs ``a`` times is cut in two where its parts, with ``l`` and ``r``
    occurrences, explain it best.  Its ``score`` is a million times ``a * a / (l * r)``,
    rounded down.  A phrase is left out if a longer phrase holds at least
    ``WITHIN_PERCENT`` of its occurrences.  Returns ``lang``, ``rank`` (from 1),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.  Equal
    scores are ranked by ``a``, then by phrase.  No text gives no rows.
    """
    counts = saved(phrase_counts(docs, least), "phrases")
    words = F.split("phrase", " ")
    phrases = counts.where("words > 1").select("lang", "phrase", words.alias("parts"), F.col("count").alias("a"))
    joined = lambda start, length: F.array_join(F.slice("parts", start, length), " ")
    size = F.size("parts")

    shorter = phrases.where(size > 2).select("lang", "a", F.explode(F.array(*(
        joined(F.lit(start), F.lit(2)) for start in (1, 2)))).alias("phrase"))
    holding = shorter.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = (phrases.join(holding, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < WITHIN_PERCENT * F.col("a"), F.lit(True))))

    cuts = kept.select("lang", "phrase", "a", "parts", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", joined(F.lit(1), F.col("cut")).alias("first"),
        joined(F.col("cut") + 1, size - F.col("cut")).alias("rest"))
    part = lambda name, value: counts.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("count").alias(value))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    score = F.call_function("div", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)"), exact("l") * exact("r"))
    scored = (cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
              .withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")).select("lang", "phrase", "a", "lowest.*"))
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return (_best(scored, best).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def _best(scored: DataFrame, best: int) -> DataFrame:
    """The best rows of each language, found first within many parts of it and then among those."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for groups in ([F.col("lang"), part], [F.col("lang")]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= best)
    return scored


def _frequent_bits(texts: DataFrame, size: int, least: int) -> np.ndarray:
    """A bit field that has the bit of every phrase with ``least`` occurrences or more set."""
    bits = min(max((size * BITS_PER_BYTE).bit_length(), LEAST_BITS), MOST_BITS)
    # The first bits of a hash name its partition, so each partition fills one stretch of the field.
    split = min(max(size // PARTITION_BYTES, 1).bit_length(), bits - 3)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, ids, words in _chunks(batches):
            hashes = WordHashes()
            values = np.fromiter((hashes[word] for word in words), dtype=np.uint64, count=len(words))
            keys = np.concatenate([(found >> np.uint64(64 - KEY_BITS)).astype(np.uint32)
                                   for _, found, _ in _phrase_keys(lang, ids, values)])
            keys, counts = np.unique(keys, return_counts=True)
            parts, bounds = np.unique(keys >> np.uint32(KEY_BITS - split), return_index=True)
            held = list(zip(parts.tolist(), np.split(keys, bounds[1:]), np.split(counts, bounds[1:])))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part for part, _, _ in held], pa.int32()),
                 pa.array([int(found.sum()) for _, _, found in held], pa.int64()),
                 pa.array([packed(np.diff(found, prepend=np.uint32(0))) for _, found, _ in held], pa.binary()),
                 pa.array([packed(found) for _, _, found in held], pa.binary())], ["part", "mass", "keys", "counts"])

    summaries = (texts.mapInArrow(summarise, "part int, mass long, keys binary, counts binary").repartition(2**split, "part")
                 .withColumn("mass", F.sum("mass").over(Window.partitionBy("part"))))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, Summary] = {}
        for batch in batches:
            for part, mass, keys, counts in zip(batch.column("part").to_pylist(), batch.column("mass").to_pylist(),
                                                batch.column("keys"), batch.column("counts")):
                if part not in merged:
                    # Rows come sorted by partition, so the one before is complete.
                    yield from _marked(merged, least, split, bits)
                    merged = {part: Summary(mass // least + 1)}
                merged[part].add(np.cumsum(unpacked(keys.as_py())), unpacked(counts.as_py()))
        yield from _marked(merged, least, split, bits)

    field = np.zeros(2**bits // 8, dtype=np.uint8)
    width = len(field) >> split
    for row in summaries.sortWithinPartitions("part").mapInArrow(merge, "part int, bits binary").collect():
        field[row.part * width:(row.part + 1) * width] = np.frombuffer(row.bits, dtype=np.uint8)
    return field


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters, each too low by ``missed`` at most."""

    def __init__(self, capacity: int):
        self.capacity, self.missed = capacity, 0
        self.keys, self.counts = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge another summary that has missed nothing."""
        self.waiting.append((keys, counts))
        if sum(len(found) for found, _ in self.waiting) > max(self.capacity, 1_000_000):
            self.settle()

    def settle(self) -> None:
        """Add up what is waiting; if there are too many counters, lower all by the first one too many."""
        keys = np.concatenate([self.keys, *(found for found, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(found for _, found in self.waiting)])
        self.waiting = []
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, dtype=np.int64)
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(self.keys) > self.capacity:
            lowered = int(np.partition(self.counts, len(self.counts) - self.capacity - 1)[len(self.counts) - self.capacity - 1])
            held = self.counts > lowered
            self.keys, self.counts, self.missed = self.keys[held], self.counts[held] - lowered, self.missed + lowered

    def frequent(self, least: int) -> np.ndarray:
        """All keys that may have occurred ``least`` times."""
        self.settle()
        return self.keys[self.counts + self.missed >= least]


def _marked(merged: dict[int, Summary], least: int, split: int, bits: int) -> Iterator[pa.RecordBatch]:
    for part, summary in merged.items():
        places = np.unique(summary.frequent(least) >> (KEY_BITS - bits)) - (part << (bits - split))
        marks = np.zeros(2**(bits - split), dtype=np.uint8)
        marks[places] = 1
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(marks).tobytes()], pa.binary())],
                                         ["part", "bits"])


def packed(values: np.ndarray) -> bytes:
    """Numbers from 0 on in two bytes each; those that need more follow in full."""
    large = values >= 65_535
    return (np.int64(len(values)).tobytes() + np.where(large, 65_535, values).astype(np.uint16).tobytes()
            + values[large].astype(np.int64).tobytes())


def unpacked(data: bytes) -> np.ndarray:
    size = int(np.frombuffer(data, dtype=np.int64, count=1)[0])
    values = np.frombuffer(data, dtype=np.uint16, count=size, offset=8).astype(np.int64)
    values[values == 65_535] = np.frombuffer(data[8 + 2 * size:], dtype=np.int64)
    return values


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Texts of one language at a time: word numbers in order, -1 where a piece ends, and the words by number."""
    for batch in _regrouped(batches):
        for lang, texts in batch.items():
            numbers: dict[bytes, int] = {PIECE_END: -1, b"": -2}
            found = []
            for text in texts:
                for words in _tokens(text):
                    found.append(np.fromiter((numbers.setdefault(word, len(numbers) - 2) for word in words), dtype=np.int64))
                found.append(np.array([-1]))
            ids = np.concatenate(found)
            yield lang, ids[ids != -2], list(numbers)[2:]


def _regrouped(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[bytes]]]:
    """Texts by language, in groups of about ``CHUNK_WORDS`` words."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            text = text.as_py() or b""
            held.setdefault(lang, []).append(text)
            size += len(text)
            if size > 6 * CHUNK_WORDS:
                yield held
                held, size = {}, 0
    yield held


def _tokens(text: bytes) -> Iterator[list[bytes]]:
    """Words and piece ends, a stretch of the text at a time; some words are empty."""
    at = 0
    while at < len(text):
        end = at + SLICE_BYTES
        if end < len(text):
            end = text.find(b" ", end) + 1 or len(text)
        yield text[at:end].translate(FOLD).replace(PIECE_END, b" \n ").split(b" ")
        at = end


def _phrase_keys(lang: str, ids: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of words: that number, the hashes of all phrases, and where they start."""
    base = np.uint64(xxhash.xxh3_64_intdigest(lang))
    word = np.where(ids >= 0, values[ids] if len(values) else np.uint64(0), np.uint64(0))
    whole = ids >= 0
    total = np.full(len(ids), base)
    for size in range(1, LONGEST + 1):
        if size > 1:
            whole, total, word = whole[:-1] & (ids[size - 1:] >= 0), total[:-1], word[1:]
        total = total + word * POSITION_FACTORS[size - 1]
        starts = np.flatnonzero(whole)
        yield size, mix(total[starts]), starts


def _exact_counts(lang: str, ids: np.ndarray, words: list[bytes], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of the marked phrases, told apart by their words and not by their hashes."""
    hashes = WordHashes()
    values = np.fromiter((hashes[word] for word in words), dtype=np.uint64, count=len(words))
    shift = np.uint64(64 - (len(frequent) * 8).bit_length() + 1)
    yield _count_table(lang, 0, [b""], [int((ids >= 0).sum())])
    # Number of the phrase up to the last word, from 0 without gaps; -1 if it is too rare to go on.
    before = np.zeros(len(ids), dtype=np.int64)
    for size, keys, starts in _phrase_keys(lang, ids, values):
        places = keys >> shift
        starts = starts[(frequent[places >> np.uint64(3)] >> (np.uint8(7) - (places & np.uint64(7)).astype(np.uint8))) & 1 == 1]
        starts = starts[before[starts] >= 0]
        exact = before[starts] * max(len(words), 1) + ids[starts + size - 1]
        _, first, number, counts = np.unique(exact, return_index=True, return_inverse=True, return_counts=True)
        before = np.full(len(ids), -1, dtype=np.int64)
        before[starts] = number
        phrases = [b" ".join([words[i] for i in ids[at:at + size]]) for at in starts[first]]
        yield _count_table(lang, size, phrases, counts)


def _count_table(lang: str, size: int, phrases: list[bytes], counts: list[int] | np.ndarray) -> pa.RecordBatch:
    rows = len(phrases)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * rows, pa.string()), pa.array([size] * rows, pa.int32()),
         pa.array(phrases, pa.binary()),
         pa.array(counts, pa.int64())], ["lang", "words", "phrase", "count"])


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language in all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
