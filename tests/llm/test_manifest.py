"""The hash tree of a document table against a plain one built in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerpoint.llm import manifest

DOCS = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree_of(digests):
    """Root, and for each digest the siblings left and right of its way up."""
    paths, level = [[] for _ in digests], [(digest, [i]) for i, digest in enumerate(digests)]
    while len(level) > 1:
        above = []
        for start in range(0, len(level), 16):
            run = level[start:start + 16]
            for at, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(d for d, _ in run[:at]), "".join(d for d, _ in run[at + 1:])))
            above.append((sha("".join(d for d, _ in run)), [i for _, below in run for i in below]))
        level = above
    return level[0][0], paths


def expected(rows):
    by_source, found = {}, []
    for row in rows:
        by_source.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf_of(row), row[0]))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {source: tree_of([leaf for _, _, leaf, _ in sorted(by_source[source])]) for source in order}
    root, last = tree_of([trees[source][0] for source in order])
    for source, way in zip(order, last):
        for (_, _, leaf, doc_id), path in zip(sorted(by_source[source]), trees[source][1]):
            found.append((doc_id, source, leaf, trees[source][0], root, [*path, *way]))
    return sorted(found, key=str)


def rows_of(sizes):
    """Rows for each source, with ids that are neither dense nor in order."""
    return [(7 * i % 10_007, source, None if i % 3 else "en", i, f"Text é {i}" if i % 5 else None, "x", None)
            for source, size in sizes.items() for i in range(size)]


@pytest.mark.parametrize("sizes", [
    {"one": 1}, {"a": 16, "b": 17}, {"hot": 4_500, "é": 256, "": 257, None: 3, **{f"s{i}": 1 for i in range(300)}}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    found = manifest.document_manifest(spark.createDataFrame(rows, DOCS).repartition(5)).collect()
    assert sorted(((*r[:5], [tuple(step) for step in r.path]) for r in found), key=str) == expected(rows)


def test_manifest_of_odd_rows(spark):
    long_text = "Long text. " * 50_000
    rows = [(None,) * 7, (None, None, None, None, "no id", None, None), (2, "", "", 0, "", "", ""), (2, "", "", 0, "", "", ""),
            (2, "", "", 0, long_text, None, None), (-3, "a", "en", 1, "x", None, None)]
    found = manifest.document_manifest(spark.createDataFrame(rows, DOCS))
    assert sorted(((*r[:5], [tuple(step) for step in r.path]) for r in found.collect()), key=str) == expected(rows)
    assert manifest.document_manifest(spark.createDataFrame([], DOCS)).count() == 0


def test_a_changed_record_leads_to_another_root(spark):
    docs = spark.createDataFrame(rows_of({"a": 300, "b": 5}), DOCS)
    # The change is made up: one text gets another ending.
    text = F.when(F.col("n_chars") == 7, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = manifest.record_digest(*(text if name == "text" else F.col(name) for name in manifest.RECORD))
    proven = manifest.document_manifest(docs, {"found": found, "n_chars": F.col("n_chars")}).select(
        "n_chars", "root", manifest.folded_root(F.col("found"), F.col("path")).alias("folded"),
        manifest.folded_root(F.col("leaf"), F.col("path")).alias("whole"), manifest.proof_digest(F.col("path")).alias("proof"), "path")
    for row in proven.collect():
        assert row.whole == row.root and (row.folded == row.root) == (row.n_chars != 7)
        assert row.proof == sha("".join(left + right for left, right in row.path))
