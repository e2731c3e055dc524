"""Personal data in texts.  All names, addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest

from ledgerpoint.llm import personal_data
from ledgerpoint.llm.personal_samples import labelled_lines

DOCS = "doc_id long, text string, base string, added string"
PATTERNS = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
            ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": lambda: True, "ip": lambda: all(int(part) <= 255 for part in m[0].split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 9 <= len(digits) <= 15}[kind]():
                found.append((m.start(), order, m.end(), kind))
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.train(spark)


def search(spark, texts, model):
    docs = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], DOCS)
    return {r.doc_id: r for r in personal_data.find_personal_data(docs, *model).collect()}


def test_base_spans_equal_those_of_plain_patterns(spark, model):
    rng = random.Random(4)
    parts = ["a@b.c", "x.y@z", "@", ".", "..", " ", "  ", "-", "_", "+", "+1", "+49 (30) 123-4567", "1.2.3.4", "256", "010", "1.2.3.4.5.6.7.8",
             "4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1112", "😀", "é", "word", "7", "(", ")", "\n", "\x00", "a@b.c_d@e.f"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3_000)]
    found = search(spark, texts, model)
    for i, text in enumerate(texts):
        base, all_spans = plain_spans(text), found[i].spans.split(",")
        assert found[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest(), text
        assert [found[i][f"n_{kind}"] for kind, _ in PATTERNS] == [sum(s.startswith(kind) for s in base) for kind, _ in PATTERNS]
        assert set(base) <= set(all_spans)
        taken = sorted(tuple(map(int, s.split(":")[1:])) for s in all_spans if s not in base and s)
        known = [tuple(map(int, s.split(":")[1:])) for s in base]
        assert all(a[1] <= b[0] for a, b in zip(taken, taken[1:])) and not any(a[0] < b[1] and b[0] < a[1] for a in taken for b in known)


def test_trees_decide_on_looser_formats(spark, model):
    texts = ["table 30 4111111111111111 7", "write to jo.doe (at) example (dot) org now", "phone: (030) 1234567",
             "host fe80::1a2b:3c4d:5e6f:7081 up", "order 4111111111111112", "from 2019-2020 on, at 12:30:45", "std::vector a::b", "see 3.14 and 27 @ 5.50"]
    spans = {i: row.spans for i, row in search(spark, texts, model).items()}
    assert spans == {0: "card:9:25", 1: "email:9:38", 2: "phone:7:20", 3: "ip:5:30", 4: "", 5: "", 6: "", 7: ""}


def test_most_of_the_unseen_lines_are_judged_rightly(spark, model):
    lines = labelled_lines(random.Random(99), 3_000)
    found = search(spark, [text for text, _, _ in lines], model)
    caught = {kind: [] for kind in personal_data.KINDS}
    false = 0
    for i, (text, kind, value) in enumerate(lines):
        marked = {(s.split(":")[0], text[int(s.split(":")[1]):int(s.split(":")[2])]) for s in found[i].spans.split(",") if s}
        if kind:
            caught[kind].append((kind, value) in marked)
        else:
            false += len(marked) > 0
    assert all(np.mean(hits) > 0.85 for hits in caught.values()), {kind: np.mean(hits) for kind, hits in caught.items()}
    assert false < 0.02 * len(lines)


def test_odd_and_very_long_texts(spark, model):
    runs = ["7" * 1_000_000, "a" * 1_000_000 + "@", "+1" + " " * 1_000_000, "1." * 50_000, "a@b.co " * 30_000, "4111111111111111 " * 5_000]
    found = search(spark, [None, "", " ", *runs], model)
    assert [found[i].spans for i in range(3)] == [""] * 3
    assert found[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[7].n_email == 30_000 and found[7].spans == ",".join(f"email:{7 * i}:{7 * i + 6}" for i in range(30_000))
    assert found[8].n_card == 0 and found[8].spans.count("card") == 5_000
    assert personal_data.find_personal_data(spark.createDataFrame([], DOCS), *model).count() == 0


def test_redaction_keeps_the_rest(spark, model):
    docs = spark.createDataFrame([(1, "Call +1 (555) 010-0199 or a@b.co.", "x", None), (1, None, None, "y"), (None, "nothing", None, None)], DOCS)
    kept = personal_data.redact_personal_data(docs, *model)
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} == {"Call <PHONE> or <EMAIL>.", None, "nothing"}
