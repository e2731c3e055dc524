"""Tamper-evident manifest of a document table: a hash tree per source, and one over the sources.

Each row is a leaf.  Leaves lie in order of their ids, and every ``FANOUT``
neighbours have one parent, up to one root for each source.  The sources' roots
are the leaves of a last tree.  A row can then be verified with nothing but the
digests beside its way to the root.

Leaves are worked on in aligned blocks.  A block keeps each of its levels as one
string of hexadecimal digests.  Fixed-width substrings of a level hash to the next
one, and the substrings on both sides of a digest are its siblings.  The blocks'
own digests are the leaves of the next, much smaller, table, until one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerpoint.llm.storage import saved

FANOUT = 16
# Leaves of a block, which therefore has two levels of parents at most.
BLOCK = FANOUT * FANOUT
DIGEST = 64
RUN = FANOUT * DIGEST
RECORD = ("doc_id", "source", "lang", "n_chars", "text")
SIBLINGS = "array<struct<left:string,right:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its value, or ``-`` for NULL."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts)), 256)


def document_manifest(docs: DataFrame, carried: dict[str, Column] | None = None) -> DataFrame:
    """The place of every document in the hash tree of the whole table.

    ``docs`` has the columns ``RECORD``.  Returns ``doc_id``, ``source``, ``leaf``,
    ``subroot`` (root of the source), ``root`` (of the table) and ``path``: for each
    level from the leaf up to the root, the siblings' digests to the ``left`` and to the
    ``right``.  ``carried`` names more columns to return, as expressions over ``docs``.

    Rows without an id come first in their source, and NULL is a source of its own,
    before all others.  Rows that share an id are ordered by their digests, so equal rows are
    separate leaves.  An empty table gives no rows.
    """
    carried = carried or {}
    # One letter before the name sets NULL apart from every source and keeps the order.
    leaves = saved(docs.select(F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("tree"),
                               record_digest(*map(F.col, RECORD)).alias("digest"),
                               F.struct("doc_id", *(value.alias(name) for name, value in carried.items())).alias("row")),
                   "leaves")
    blocks, largest = _blocks(_placed(leaves, [F.col("row")["doc_id"], F.col("digest")]))
    blocks = _with_way_up(blocks, largest)

    tops = _placed(blocks.groupBy("tree").agg(F.first("top").alias("digest"))
                   .select(F.lit("").alias("tree"), "digest", F.col("tree").alias("row")), [F.col("row")])
    sources, count = _blocks(tops)
    ways = _members(_with_way_up(sources, count)).select(
        F.col("member")["row"].alias("tree"), F.col("way").alias("last_way"), F.col("top").alias("root"))
    return (_members(blocks.join(ways, "tree"), "root", "last_way")
            .select("member.row.doc_id", F.when(F.col("tree") != "", F.substring("tree", 2, 2**31 - 1)).alias("source"),
                    F.col("member")["digest"].alias("leaf"), F.col("top").alias("subroot"), "root",
                    F.concat("way", "last_way").alias("path"), *(f"member.row.{name}" for name in carried)))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to: each level hashes the digest so far between its siblings."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _placed(nodes: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``place``, the number of a node in its tree from 0, and ``nodes``, how many the tree has.

    Nodes are sorted over ranges of (tree, order), so one large tree lies in many ranges.
    A range then only has to know how many nodes of the tree lie in the ranges before it.
    """
    ranged = saved(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), "ordered")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("held"))
              .select("tree", "range", (F.coalesce(F.sum("held").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                      F.sum("held").over(tree).alias("nodes")))
    return (ranged.join(starts, ["tree", "range"])
            .select("tree", (F.col("at") + F.col("shift")).alias("place"), "nodes", "digest", "row"))


def _blocks(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Blocks of up to ``BLOCK`` neighbours with their levels and own ``digest``, and the size of the largest tree.

    A tree of one node needs no parent, and one of up to ``FANOUT`` nodes only one level of them.
    """
    members = F.array_sort(F.collect_list(F.struct("place", "digest", "row")))
    runs = F.sequence(F.lit(0), F.floor((F.size("members") - 1) / FANOUT).cast("int"))
    blocks = saved(
        nodes.groupBy("tree", "nodes", F.floor(F.col("place") / BLOCK).alias("block")).agg(members.alias("members"))
        .withColumn("level", F.array_join(F.transform("members", lambda member: member["digest"]), ""))
        .withColumn("parents", F.array_join(F.transform(runs, lambda run: F.sha2(
            F.substring("level", run * RUN + 1, F.lit(RUN)), 256)), ""))
        .withColumn("digest", F.when(F.col("nodes") == 1, F.col("level")).when(F.col("nodes") <= FANOUT, F.col("parents"))
                    .otherwise(F.sha2("parents", 256))), "blocks")
    return blocks, blocks.agg(F.max("nodes")).first()[0] or 0


def _with_way_up(blocks: DataFrame, largest: int) -> DataFrame:
    """Add each block's ``above``, the siblings on its way to the root of its tree, and that root as ``top``."""
    if largest <= BLOCK:
        return blocks.withColumns({"above": F.array().cast(SIBLINGS), "top": F.col("digest")})
    next_nodes = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("nodes") / BLOCK).alias("nodes"),
                               "digest", F.lit(None).cast("string").alias("row"))
    upper, most = _blocks(next_nodes)
    found = _members(_with_way_up(upper, most)).select(
        "tree", F.col("member")["place"].alias("block"), F.col("way").alias("above"), "top")
    return blocks.join(found, ["tree", "block"])


def _members(blocks: DataFrame, *kept: str) -> DataFrame:
    """One row for each ``member`` of a block, with its siblings up to the root of the tree as ``way``."""
    at = F.col("member")["place"] % BLOCK
    steps = (F.when(F.col("nodes") == 1, F.array().cast(SIBLINGS))
             .when(F.col("nodes") <= FANOUT, F.array(_flanks("level", at)))
             .otherwise(F.array(_flanks("level", at), _flanks("parents", F.floor(at / FANOUT)))))
    return (blocks.select("tree", "nodes", "level", "parents", "above", "top", *kept, F.explode("members").alias("member"))
            .select("tree", "member", "top", *kept, F.concat(steps.cast(SIBLINGS), "above").alias("way")))


def _flanks(level: str, at: Column) -> Column:
    """The digests before and after number ``at`` of a level, within its run."""
    at = at.cast("int")
    run = F.floor(at / FANOUT).cast("int") * RUN
    return F.struct(F.substring(level, run + 1, at * DIGEST - run).alias("left"),
                    F.substring(level, (at + 1) * DIGEST + 1, run + RUN - (at + 1) * DIGEST).alias("right"))
