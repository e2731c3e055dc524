"""Secret scan: fixed patterns, and formats inferred from the credentials they find.

Credentials found by the patterns are labelled examples.  For each kind, their
prefix tree is folded into a small probabilistic automaton: two states merge when
the frequencies of what follows them could come from one distribution.  One more
automaton is inferred from tokens of ordinary text.  Every other token that is long
enough is then scored, and is reported when its format is as likely as that of the
examples and far less likely in ordinary text.

The texts are read twice, to collect examples and to search.  Only the kinds of
characters in an example leave the task that found it, never the credential.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledgerpoint.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGNED_CHARS = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex")
INFERRED = "format"

# All other tokens of this length are scored, without the full stops after them.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{8,}", re.ASCII)

# Examples of each kind that an automaton is inferred from, at most and at least, and their greatest length.
EXAMPLES, FEWEST_EXAMPLES, EXAMPLE_CHARS = 2_000, 30, 256
# Chance of keeping two states apart that are the same.
MERGE_ERROR = 0.05
# Share of the examples whose likelihood is too low, or too high, to count as usual.
TAIL = 0.005
# How many times likelier a token must be as a credential than as ordinary text.
LEAST_ODDS = 1_000
REPLACEMENT = "<SECRET>"
CACHED_FORMATS = 100_000

# Characters that a format does not tell apart share a symbol.
SYMBOLS = str.maketrans({**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "1"),
                         **dict.fromkeys("ghijklmnopqrstuvwxyz", "2"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "3"),
                         **{c: str(4 + i) for i, c in enumerate("+/_.=-")}})
SYMBOL_COUNT = 10


@dataclass(frozen=True)
class FormatAutomaton:
    """``following[s, x]`` is the state after symbol ``x`` in state ``s`` and ``log_chance`` its
    log probability; the last column of ``log_chance`` is that of the end.  ``usual`` is the range
    in which the examples' likelihoods lie."""

    following: np.ndarray
    log_chance: np.ndarray
    usual: tuple[float, float] = (-np.inf, np.inf)

    def likelihood(self, symbols: str) -> float:
        """Mean log probability per character."""
        state, total = 0, 0.0
        for symbol in map(int, symbols):
            total += self.log_chance[state, symbol]
            state = self.following[state, symbol]
        return float(total + self.log_chance[state, -1]) / (len(symbols) + 1)


class SecretFormats(dict):
    """Whether a token of given symbols looks like a credential; remembers short ones."""

    def __init__(self, formats: list[FormatAutomaton], ordinary: FormatAutomaton):
        super().__init__()
        self.formats, self.ordinary = formats, ordinary

    def __missing__(self, symbols: str) -> bool:
        least = self.ordinary.likelihood(symbols) + np.log(LEAST_ODDS) / (len(symbols) + 1)
        fits = any(low <= likelihood <= high and likelihood >= least for low, high, likelihood in
                   ((*automaton.usual, automaton.likelihood(symbols)) for automaton in self.formats))
        if len(self) >= CACHED_FORMATS:
            self.clear()
        if len(symbols) <= 64:
            self[symbols] = fits
        return fits

    def spans(self, text: str, known: list[tuple[int, int, int, str]]) -> list[tuple[int, int]]:
        """Start and end of all tokens outside the ``known`` spans that look like a credential."""
        if not self.formats:
            return []
        return [(start, end) for start, end, token in candidates(text, known) if self[token.translate(SYMBOLS)]]


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``start``, kind number, ``end`` and credential of each fixed pattern's matches."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, known: list[tuple[int, int, int, str]]) -> list[tuple[int, int, str]]:
    """Tokens outside the known spans that could be credentials."""
    found, i, reached = [], 0, 0
    for match in CANDIDATE.finditer(text):
        while i < len(known) and known[i][0] < match.end():
            reached = max(reached, known[i][2])
            i += 1
        token = match[0].rstrip(".")
        if reached <= match.start() and len(token) >= ASSIGNED_CHARS:
            found.append((match.start(), match.start() + len(token), token))
    return found


def infer_automaton(examples: list[str]) -> FormatAutomaton:
    """Fold the prefix tree of ``examples``, given as symbols, into a probabilistic automaton.

    States are taken breadth first.  Each one merges with the first accepted state
    that it is compatible with, or is accepted as a new state.
    """
    children: list[dict[int, int]] = [{}]
    counts, ends = [0], [0]
    for example in examples:
        node = 0
        counts[0] += 1
        for symbol in map(int, example):
            if symbol not in children[node]:
                children[node][symbol] = len(children)
                children.append({})
                counts.append(0)
                ends.append(0)
            node = children[node][symbol]
            counts[node] += 1
        ends[node] += 1

    bound = np.sqrt(np.log(2 / MERGE_ERROR) / 2)

    def alike(a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            allowed = bound * (counts[a] ** -0.5 + counts[b] ** -0.5)
            if allowed >= 1:
                continue
            shares = [(ends[a] / counts[a], ends[b] / counts[b])]
            for symbol in children[a].keys() | children[b].keys():
                pair = children[a].get(symbol), children[b].get(symbol)
                shares.append(tuple(counts[x] / counts[y] if x is not None else 0 for x, y in zip(pair, (a, b))))
                if None not in pair:
                    todo.append(pair)
            if any(abs(x - y) > allowed for x, y in shares):
                return False
        return True

    def fold(a: int, b: int) -> None:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            counts[a] += counts[b]
            ends[a] += ends[b]
            for symbol, child in children[b].items():
                if symbol in children[a]:
                    todo.append((children[a][symbol], child))
                else:
                    children[a][symbol] = child

    accepted = [0]
    while True:
        edge = next(((state, symbol, child) for state in accepted for symbol, child in sorted(children[state].items())
                     if child not in accepted), None)
        if edge is None:
            break
        state, symbol, child = edge
        same = next((other for other in accepted if alike(other, child)), None)
        if same is None:
            accepted.append(child)
        else:
            children[state][symbol] = same
            fold(same, child)

    number = {state: i for i, state in enumerate(accepted)}
    following = np.zeros((len(accepted), SYMBOL_COUNT), dtype=np.int64)
    chance = np.full((len(accepted), SYMBOL_COUNT + 1), 0.01)
    passed = np.zeros_like(chance)
    for state, i in number.items():
        for symbol, child in children[state].items():
            following[i, symbol] = number[child]
    for example in examples:
        i = 0
        for symbol in map(int, example):
            passed[i, symbol] += 1
            i = following[i, symbol]
        passed[i, -1] += 1
    chance += passed
    automaton = FormatAutomaton(following, np.log(chance / chance.sum(axis=1, keepdims=True)))
    if not examples:
        return automaton
    usual = np.quantile([automaton.likelihood(example) for example in examples], [TAIL, 1 - TAIL])
    return FormatAutomaton(following, automaton.log_chance, (float(usual[0]), float(usual[1])))


def infer_formats(docs: DataFrame, examples: int = EXAMPLES) -> SecretFormats:
    """An automaton for each kind with enough distinct credentials, and one for ordinary text.

    Each is inferred from a bounded sample.  Ordinary text gives one token of each distinct text.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                known = base_spans(text)
                rows += [(kind, xxhash.xxh3_64_intdigest(value), value) for _, kind, _, value in known]
                if others := candidates(text, known):
                    key = xxhash.xxh3_64_intdigest(text)
                    rows.append((len(KINDS), key, others[key % len(others)][2]))
            rows = [(kind, key - 2**63, value.translate(SYMBOLS)) for kind, key, value in rows if len(value) <= EXAMPLE_CHARS]
            kinds, keys, symbols = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.int32()), pa.array(keys, pa.int64()),
                                              pa.array(symbols, pa.string())], ["kind", "key", "symbols"])

    found = docs.select("text").mapInArrow(search, "kind int, key long, symbols string").distinct()
    place = F.row_number().over(Window.partitionBy("kind").orderBy("key", "symbols"))
    samples: dict[int, list[str]] = {kind: [] for kind in range(len(KINDS) + 1)}
    for row in found.withColumn("place", place).where(F.col("place") <= examples).collect():
        samples[row.kind].append(row.symbols)
    ordinary = infer_automaton(samples.pop(len(KINDS)))
    return SecretFormats([infer_automaton(sample) for sample in samples.values() if len(sample) >= FEWEST_EXAMPLES], ordinary)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in the whole text of every document.

    ``docs`` needs ``doc_id`` and ``text``; NULL counts as an empty text.  Returns
    ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (digest of the
    fixed patterns' spans) and ``spans`` (those and the inferred ones), both written
    as ``kind:start:end`` in code points, by start and joined by commas.  Repeated rows
    each give a row.
    """
    formats = infer_formats(docs)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                base = base_spans(text)
                known = [(start, kind, end) for start, kind, end, _ in base]
                more = [(start, len(KINDS), end) for start, end in formats.spans(text, base)]
                kinds = [kind for _, kind, _ in known]
                rows.append((*(kinds.count(i) for i in range(len(KINDS))),
                             hashlib.sha256(_written(known).encode()).hexdigest(), _written(sorted(known + more))))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, pa.int64()) for c in columns[:3]),
                 *(pa.array(c, pa.string()) for c in columns[3:])],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        report, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each credential in ``text`` replaced by a placeholder; other columns stay.

    Of an assignment only the assigned value goes, so that the text still reads well.
    """
    formats = infer_formats(docs)

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _redact(text, formats), na_action="ignore")

    return docs.withColumn("text", redacted("text"))


def _redact(text: str, formats: SecretFormats) -> str:
    known = base_spans(text)
    spans = [(end - len(value), end) for _, _, end, value in known]
    spans += formats.spans(text, known)
    parts, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{(*KINDS, INFERRED)[kind]}:{start}:{end}" for start, kind, end in spans)


def run_find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents."""
    return find_secrets(read_table(spark, data_dir, "documents"))
