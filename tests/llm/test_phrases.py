"""Collocations against counts made in plain Python.  All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerpoint.llm import phrases

DOCS = "text string, lang string, phrase string, count int"


def plain_counts(rows):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        folded = (text or "").translate({code: code + 32 for code in range(ord("A"), ord("Z") + 1)})
        for piece in re.split("[.,;:!?\x0a-\x0d]", folded):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                for at in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[at:at + size])] += 1
    return counts, total


def plain_collocations(rows, least, best):
    counts, total = plain_counts(rows)
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            if any(100 * b >= 50 * a for q, b in candidates.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                  for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(found)


def sample_rows(count):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["É", " x", "A.b", "c\td", "e\n", "New York", "new york city", "!", "\x1c"]
    return [(" ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randint(0, 60))), rng.choice(["en", "en", "de", None]))
            for _ in range(count)]


@pytest.fixture(params=["usual", "small chunks"])
def chunked(request, monkeypatch):
    """Small chunks let every text cross the borders of slices and summaries."""
    if request.param == "small chunks":
        monkeypatch.setattr(phrases, "CHUNK_WORDS", 200)
        monkeypatch.setattr(phrases, "SLICE_BYTES", 50)
        monkeypatch.setattr(phrases, "PARTITION_BYTES", 4_000)
        monkeypatch.setattr(phrases, "LEAST_BITS", 6)
        monkeypatch.setattr(phrases, "MOST_BITS", 12)


def test_collocations_equal_plain_counts(spark, chunked):
    rows = sample_rows(800)
    found = phrases.collocations(spark.createDataFrame([(*row, "", 1) for row in rows], DOCS).repartition(3), 10, 40)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 10, 40)


def test_collocations_of_odd_rows(spark):
    rows = [(None, None), ("", "en"), (" .. \n", "en"), ("one", "de"), ("a b " * 40_000, "fr"), ("x" * 3_000_000, "fr"), ("ä ö. " * 9, "es")]
    docs = spark.createDataFrame([(*row, None, None) for row in rows], DOCS)
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == plain_collocations(rows, 10, 2_000)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_a_full_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(5)
    keys = np.concatenate([np.repeat(np.arange(40), 50), rng.integers(100, 10**6, 20_000)])
    rng.shuffle(keys)
    summary = phrases.Summary(capacity=len(keys) // 50 + 1)
    for part in np.array_split(keys, 30):
        summary.add(*np.unique(part, return_counts=True))
        summary.settle()
        assert len(summary.keys) <= summary.capacity
    assert summary.missed > 0 and set(range(40)) <= set(summary.frequent(50).tolist())


def test_numbers_are_packed_and_unpacked():
    for values in ([], [0, 1, 65_534, 65_535, 65_536, 2**40], [3] * 5):
        assert phrases.unpacked(phrases.packed(np.array(values, dtype=np.int64))).tolist() == values
