"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents are linked when the Jaccard similarity of their five-word shingle
sets reaches a bound.  Work goes in four steps, all of them Spark jobs:

1. Every text becomes its set size, a key of the whole set and a MinHash
   signature.  Texts with equal sets form one class; one member stands for it.
2. The forest holds several trees, each of which sorts the signatures by its own
   order of coordinates.  Neighbours in a tree are the documents that share a
   prefix.  The prefix is as short as its region allows: a region with more than
   ``REGION_LIMIT`` documents is cut by longer prefixes until its parts fit.
3. The documents of a region are compared on their full shingle sets, so every
   link is confirmed exactly.
4. Long prefixes separate some similar documents.  All documents whose region had to be
   cut are therefore also joined on their rarest shingles, which finds every link between
   groups that the forest left apart.
5. Links and classes give connected components.

A region's size is bounded, and it yields at most one link for each of its
documents.  The join on rare shingles leaves out pairs that are in one group already,
but can grow with the square of the number of groups that share a rare shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerpoint.llm.components import connected_components
from ledgerpoint.llm.shingles import WordHashes, mix, shingle_set
from ledgerpoint.llm.storage import saved
from ledgerpoint.sources.tables import read_table

COORDINATES = 128
TREES = 24
# Prefix lengths at which a region may be cut, shortest first.
DEPTHS = (4, 6, 8, 10, 12, 15, 18, 22, 27, 32)
REGION_LIMIT = 64
# Shared counters of the shingles of crowded regions: 16 MB with each task.
COUNTERS = 2**22

_RNG = np.random.default_rng(20_240_501)
_FACTORS = _RNG.integers(0, 2**31, COORDINATES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RNG.integers(0, 2**32, COORDINATES, dtype=np.uint32)
_ORDERS = np.stack([_RNG.permutation(COORDINATES)[:DEPTHS[-1]] for _ in range(TREES)])


def near_duplicates(docs: DataFrame, similarity_percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets are at least this similar, directly or by a chain.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the smallest
    ``doc_id`` of the group) and ``kept`` (true for that document).  A document
    without words has an empty set and is linked with nothing.  A row without a
    ``doc_id`` is returned with no component and is kept.
    """
    signed = saved(docs.select("doc_id", F.col("text").cast("binary").alias("text"))
                   .mapInArrow(_sign_batches, "doc_id long, n_shingles long, set_key binary, signature binary"),
                   "signatures")
    known = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = saved(known.groupBy("set_key").agg(F.min("doc_id").alias("class_id"),
                                                 F.first("signature").alias("signature"),
                                                 F.count("*").alias("copies")), "classes")
    regions, dense = _regions(classes)
    groups = connected_components(_confirmed_links(docs, regions, similarity_percent))
    if dense is not None:
        missed = saved(_missed_links(docs, dense, groups, similarity_percent), "links")
        if not missed.isEmpty():
            groups = connected_components(missed.unionByName(
                groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    resolved = (classes.select("set_key", "class_id")
                .join(groups, F.col("class_id") == F.col("node"), "left")
                .select("set_key", F.coalesce("component", "class_id").alias("component")))
    return (signed.select("doc_id", "n_shingles", "set_key").join(resolved, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
                    .alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, similarity_percent: int = 85) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, with all its columns.

    Of rows that repeat a ``doc_id`` one stays; rows without an id all stay.
    """
    dropped = near_duplicates(docs, similarity_percent).where("NOT kept").select("doc_id")
    return (docs.where("doc_id IS NOT NULL").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL")).select(*docs.columns))


def _regions(classes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """``region`` and ``members`` (sorted class ids): the neighbourhoods to compare.

    Also the ``class_id`` of all documents that had a region too large for the shortest prefix, if any.
    """
    entries = classes.select("class_id", "signature").mapInArrow(
        _shallow_batches, "class_id long, tree int, prefix long")
    sizes = entries.groupBy("prefix").agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(entries.join(sizes, "prefix"), "prefixes")
    small = shared.where(F.col("size") <= REGION_LIMIT).select("class_id", F.col("prefix").alias("region"))

    trees = shared.where(F.col("size") > REGION_LIMIT).groupBy("class_id").agg(F.collect_set("tree").alias("trees"))
    crowded = saved(classes.select("class_id", "signature").join(trees, "class_id")
                    .mapInArrow(_deep_batches, "class_id long, prefixes array<long>"), "crowded")
    dense = None if crowded.isEmpty() else crowded.select("class_id").distinct()
    found = [small]
    for longer in range(1, len(DEPTHS)):
        at = crowded.select("class_id", "prefixes").withColumn("prefix", F.col("prefixes")[longer])
        sizes = at.groupBy("prefix").agg(F.count("*").alias("size"), F.min("class_id").alias("leader"))
        cut = saved(at.join(sizes, "prefix"), "crowded")
        found.append(cut.where(F.col("size") <= REGION_LIMIT).select("class_id", F.col("prefix").alias("region")))
        crowded = cut.where(F.col("size") > REGION_LIMIT)
        if crowded.isEmpty():
            break
    else:
        # Documents that agree on the longest prefix and still are too many meet in
        # blocks, and each block also holds the leader of them all.
        part = F.pmod(F.xxhash64("class_id"), F.ceil(F.col("size") / (REGION_LIMIT // 2)))
        blocks = crowded.select("class_id", "leader", F.xxhash64("prefix", part).alias("region"))
        found += [blocks.select("class_id", "region"), blocks.select(F.col("leader").alias("class_id"), "region").distinct()]
    regions = (reduce(DataFrame.unionByName, found)
               .groupBy("region").agg(F.sort_array(F.collect_set("class_id")).alias("members"))
               .where(F.size("members") > 1)
               .groupBy("members").agg(F.min("region").alias("region")))
    return regions, dense


def _confirmed_links(docs: DataFrame, regions: DataFrame, similarity_percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` that join the linked documents of each region."""
    wanted = (regions.select(F.explode("members").alias("doc_id"), "region")
              .groupBy("doc_id").agg(F.collect_list("region").alias("regions")))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(wanted, "doc_id")
    sets = texts.mapInArrow(_set_batches, "region long, doc_id long, shingles binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _link_batches(batches, similarity_percent)

    return sets.repartition("region").sortWithinPartitions("region", "doc_id").mapInArrow(compare, "a long, b long")


def _missed_links(docs: DataFrame, dense: DataFrame, groups: DataFrame, similarity_percent: int) -> DataFrame:
    """All pairs ``a``, ``b`` of similar ``dense`` documents that are in different ``groups``.

    Similar sets of n shingles share this percentage of n at least.  So they have one in common
    among the first of each, as many as may differ and one more, whatever the order of all shingles.  Here those
    held within one group only come first, then the others by rarity.  A document with enough of the former
    can't be similar to any of another group and drops out.  The first shingle that two share also has
    enough after it in both sets, or the pair can't be similar.

    Rarity is read from ``COUNTERS`` counters that shingles share by their hash.  That table has the same
    size for any input, so it travels with the tasks, and no shingle is shuffled to learn its count.  Shared
    counters blur the order, which costs some more candidates but no link.
    """
    owners = saved(dense.join(groups, F.col("class_id") == F.col("node"), "left")
                   .select(F.col("class_id").alias("doc_id"), F.coalesce("component", "class_id").alias("component")), "owners")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(owners, "doc_id")
    counted = (texts.mapInArrow(partial(_count_batches, counters=COUNTERS), "counter int, holders long, low long, high long")
               .groupBy("counter").agg(F.sum("holders").alias("holders"), F.min("low").alias("low"), F.max("high").alias("high"))
               .where("low < high").select("counter", F.least("holders", F.lit(2**31 - 1)).cast("int").alias("holders"))
               .toArrow())
    holders = np.zeros(COUNTERS, dtype=np.int32)
    holders[counted.column("counter").to_numpy()] = counted.column("holders").to_numpy()
    rarity = docs.sparkSession.sparkContext.broadcast(holders)

    def list_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rare_batches(batches, rarity.value, similarity_percent)

    rare = saved(texts.mapInArrow(list_rare, "doc_id long, component long, size long, shingle long, after long"), "rare")
    first = rare.select("shingle", F.col("doc_id").alias("a"), F.col("component").alias("in_a"), F.col("size").alias("size_a"),
                        F.col("after").alias("after_a"))
    second = rare.select("shingle", F.col("doc_id").alias("b"), F.col("component").alias("in_b"), F.col("size").alias("size_b"),
                         F.col("after").alias("after_b"))
    most = 1 + F.least("after_a", "after_b")
    pairs = saved(first.join(second, "shingle").where("in_a < in_b")
                  .where(100 * F.least("size_a", "size_b") >= similarity_percent * F.greatest("size_a", "size_b"))
                  .where(100 * most >= similarity_percent * (F.col("size_a") + F.col("size_b") - most))
                  .select("a", "b").distinct(), "pairs")
    regions = pairs.select(F.xxhash64("a", "b").alias("region"), F.array("a", "b").alias("members"))
    return _confirmed_links(docs, regions, similarity_percent)


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Low half of the least value of each hash function over the set."""
    values = shingles.astype(np.uint32)
    least = np.full(COORDINATES, 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(values), 2048):
        part = values[start:start + 2048]
        np.minimum(least, (_FACTORS[:, None] * part + _OFFSETS[:, None]).min(axis=1), out=least)
    return least.astype(np.uint16)


def _sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), hashes)
            sizes.append(len(shingles))
            keys.append(_set_key(shingles))
            signatures.append(_signature(shingles).tobytes() if len(shingles) else b"")
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_key", "signature"])


def _set_key(shingles: np.ndarray) -> bytes:
    """128 bits that are equal for equal sets."""
    return np.array([mix(shingles + np.uint64(i)).sum(dtype=np.uint64) for i in (1, 2)]).tobytes()


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(len(column), COORDINATES)


def _prefix_keys(signatures: np.ndarray, tree: int, depths: tuple[int, ...]) -> list[np.ndarray]:
    """A 64-bit key of each signature's first coordinates in a tree's order, for each depth."""
    key = np.full(len(signatures), tree + 1, dtype=np.uint64)
    found = []
    for i, coordinate in enumerate(_ORDERS[tree][:depths[-1]], start=1):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signatures[:, coordinate].astype(np.uint64) + np.uint64(i))
        if i in depths:
            found.append(key.view(np.int64))
    return found


def _shallow_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, signatures = batch.column("class_id"), _matrix(batch.column("signature"))
        for tree in range(TREES):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.full(len(ids), tree, dtype=np.int32)),
                 pa.array(_prefix_keys(signatures, tree, DEPTHS[:1])[0])], ["class_id", "tree", "prefix"])


def _deep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("class_id").to_numpy()
        signatures = _matrix(batch.column("signature"))
        trees = batch.column("trees").to_pylist()
        for tree in range(TREES):
            rows = np.array([i for i, wanted in enumerate(trees) if tree in wanted], dtype=np.int64)
            if not len(rows):
                continue
            keys = np.stack(_prefix_keys(signatures[rows], tree, DEPTHS), axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array(list(keys), pa.list_(pa.int64()))], ["class_id", "prefixes"])


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        for doc_id, text, regions in zip(batch.column("doc_id").cast(pa.int64()), batch.column("text"),
                                         batch.column("regions")):
            shingles, regions = shingle_set(text.as_py(), hashes).tobytes(), regions.as_py()
            yield pa.RecordBatch.from_arrays(
                [pa.array(regions, pa.int64()), pa.array([doc_id.as_py()] * len(regions), pa.int64()),
                 pa.array([shingles] * len(regions), pa.binary())], ["region", "doc_id", "shingles"])


def _count_batches(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    """Per counter: the shingles that fall on it, and the least and greatest group that holds one."""
    hashes = WordHashes()
    holders = np.zeros(counters, dtype=np.int64)
    low = np.full(counters, 2**63 - 1, dtype=np.int64)
    high = np.full(counters, -2**63, dtype=np.int64)
    for batch in batches:
        for text, component in zip(batch.column("text"), batch.column("component").to_pylist()):
            at = _counters(shingle_set(text.as_py(), hashes), counters)
            np.add.at(holders, at, 1)
            low[at] = np.minimum(low[at], component)
            high[at] = np.maximum(high[at], component)
    used = np.flatnonzero(holders)
    for start in range(0, len(used), 65_536):
        at = used[start:start + 65_536]
        yield pa.RecordBatch.from_arrays(
            [pa.array(at.astype(np.int32)), pa.array(holders[at]), pa.array(low[at]), pa.array(high[at])],
            ["counter", "holders", "low", "high"])


def _counters(shingles: np.ndarray, counters: int) -> np.ndarray:
    return (mix(shingles) % np.uint64(counters)).astype(np.int64)


def _rare_batches(batches: Iterator[pa.RecordBatch], holders: np.ndarray,
                  similarity_percent: int) -> Iterator[pa.RecordBatch]:
    """The shingles by which a document can meet a similar one of another group.

    ``holders`` is 0 where all shingles of a counter lie within one group.
    """
    hashes = WordHashes()
    for batch in batches:
        for doc_id, text, component in zip(batch.column("doc_id").to_pylist(), batch.column("text"),
                                           batch.column("component").to_pylist()):
            shingles = shingle_set(text.as_py(), hashes)
            size = len(shingles)
            count = holders[_counters(shingles, len(holders))]
            first = np.lexsort((shingles, count))[:size + 1 - -(-size * similarity_percent // 100)]
            places = np.flatnonzero(count[first])
            if len(places):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(places), value, dtype=np.int64)) for value in (doc_id, component, size)]
                    + [pa.array(shingles[first[places]].view(np.int64)), pa.array(size - 1 - places)],
                    ["doc_id", "component", "size", "shingle", "after"])


def _link_batches(batches: Iterator[pa.RecordBatch], similarity_percent: int) -> Iterator[pa.RecordBatch]:
    """Compare rows that follow each other with the same region."""
    region, ids, sets, links = None, [], [], []
    for batch in batches:
        for now, doc_id, shingles in zip(batch.column("region").to_pylist(), batch.column("doc_id").to_pylist(),
                                         batch.column("shingles")):
            if now != region:
                links += _region_links(ids, sets, similarity_percent)
                region, ids, sets = now, [], []
            if not ids or ids[-1] != doc_id:
                ids.append(doc_id)
                sets.append(np.frombuffer(shingles.as_py(), dtype=np.uint64))
        if links:
            yield _link_table(links)
            links = []
    links += _region_links(ids, sets, similarity_percent)
    if links:
        yield _link_table(links)


def _link_table(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links)
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _region_links(ids: list[int], sets: list[np.ndarray], similarity_percent: int) -> list[tuple[int, int]]:
    """One link from each document to an earlier one of its group within the region."""
    if len(ids) < 2:
        return []
    sizes = np.array([len(x) for x in sets], dtype=np.int64)
    common = shared_counts(sets)
    linked = 100 * common >= similarity_percent * (sizes[:, None] + sizes[None, :] - common)
    links, todo = [], set(range(len(ids)))
    while todo:
        frontier = [min(todo)]
        todo.discard(frontier[0])
        while frontier:
            at = frontier.pop()
            for other in [i for i in np.flatnonzero(linked[at]) if i in todo]:
                todo.discard(other)
                frontier.append(other)
                links.append((ids[at], ids[other]))
    return links


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of a few sets."""
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    first = np.concatenate([[True], values[1:] != values[:-1]]) if len(values) else np.empty(0, dtype=bool)
    column = np.cumsum(first) - 1
    counts = np.zeros((len(sets), len(sets)), dtype=np.int64)
    width = 16_384
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[owners[low:high], column[low:high] - start] = 1
        counts += (held @ held.T).astype(np.int64)
    return counts


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
