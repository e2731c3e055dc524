"""Packing of tokenised documents into fixed-length training sequences.

Each task packs its own documents online.  Pieces go into partly filled
sequences by the sum-of-squares rule: of all fill levels that have room, take
the one that leaves the smallest sum of squared numbers of open sequences per
level.  Only those numbers are needed, kept in an array indexed by level.
"""

from __future__ import annotations

import base64
import binascii
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark import TaskContext

from ledgerpoint.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern and the special token that belong to the rank file.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# Open sequences a task holds at most before it joins them into full ones.
OPEN_SEQUENCES = 512
# Texts are encoded in stretches of about this length, cut where words part.
STRETCH = 100_000
# Runs of white space too long for the split pattern, which would keep a state for each character.
SPACE = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(rf"(?<!{SPACE}){SPACE}{{100000,}}+")

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise every document and place all its tokens into sequences.

    ``docs`` needs ``doc_id`` and ``text``; NULL counts as an empty text.  A
    document's ids are those of its whole text and an end token.  Returns a row
    per piece: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32`` (checksum of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.  No
    sequence is longer than ``sequence_tokens``.  All are full, except that what
    is left at the end of a task goes into sequences whose lengths are powers of
    two, which need no padding either.  Rows that repeat are packed each for itself.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks number their sequences apart from each other, and alike when repeated.
        packer = Packer(sequence_tokens, TaskContext.get().partitionId() << 33)
        encoding = load_encoding(ranks)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                packer.add(doc_id, encode(encoding, text.as_py() or ""))
                if len(packer.rows) >= 20_000:
                    yield packer.take_rows()
        packer.finish()
        yield packer.take_rows()

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def load_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of the whole text and the end token.

    A very long run of white space is one piece of the split pattern, but for its last
    character if a word follows.  It is encoded as such.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += _encode_stretches(encoding, text[at:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    ids += _encode_stretches(encoding, text[at:])
    ids.append(END_TOKEN)
    return np.array(ids, dtype="<u4")


def _encode_stretches(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text that goes through in stretches.

    A stretch ends where a space follows a character other than white space: a word
    always starts there, so the ids stay the same.
    """
    ids, at = [], 0
    while at < len(text):
        end = at + STRETCH
        while 0 < end < len(text) and not (text[end] == " " and not text[end - 1].isspace()):
            end = text.find(" ", end + 1)
        end = len(text) if end <= 0 else min(end, len(text))
        ids += encoding.encode(text[at:end], allowed_special="all")
        at = end
    return ids


class Packer:
    """Sequences that are being filled, and the finished rows of one task."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        # For each fill level, the open sequences there; ``counts`` has their number.
        self.levels: list[list[list[tuple]]] = [[] for _ in range(size)]
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self._emit([(doc_id, start, ids[start:start + self.size], len(ids))])
        if whole < len(ids):
            self._place((doc_id, whole, ids[whole:], len(ids)))
            if self.counts.sum() > OPEN_SEQUENCES:
                self._join(keep_rest=True)

    def _place(self, piece: tuple) -> None:
        length = len(piece[2])
        room = self.size - length
        # Change of the sum of squares if the piece goes to each level; level 0 opens a sequence.
        moved_to = 2 * self.counts[length:self.size + 1] + 1
        moved_to[-1] = 0
        change = moved_to - 2 * self.counts[:room + 1] + 1
        change[self.counts[:room + 1] == 0] = np.iinfo(np.int64).max
        change[0] = moved_to[0]
        # Of equal choices the fullest level wins.
        level = room - int(change[::-1].argmin())
        held = self.levels[level].pop() if level else []
        self.counts[level] -= level > 0
        held.append(piece)
        if level + length == self.size:
            self._emit(held)
        else:
            self.levels[level + length].append(held)
            self.counts[level + length] += 1

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), binascii.crc32(ids.tobytes()), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def _join(self, keep_rest: bool) -> None:
        """Cut the pieces of all open sequences anew, so that they fill sequences without a gap."""
        pieces = [piece for level in reversed(self.levels) for held in level for piece in held]
        self.levels = [[] for _ in range(self.size)]
        self.counts[:] = 0
        held, filled = [], 0
        rest = sum(len(piece[2]) for piece in pieces)
        goal = self.size
        for doc_id, start, ids, total in pieces:
            while len(ids):
                if not filled and rest < self.size and not keep_rest:
                    goal = 1 << (rest.bit_length() - 1)
                part = ids[:goal - filled]
                held.append((doc_id, start, part, total))
                start, ids, filled, rest = start + len(part), ids[len(part):], filled + len(part), rest - len(part)
                if filled == goal:
                    self._emit(held)
                    held, filled = [], 0
        if held:
            self.levels[filled].append(held)
            self.counts[filled] = 1

    def finish(self) -> None:
        self._join(keep_rest=False)

    def take_rows(self) -> pa.RecordBatch:
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        columns = list(zip(*self.rows)) or [()] * len(names)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names)


def tokenizer_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Ranks of the file in the folder given, or in the one that ``TOKENIZER_DIR`` names."""
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_ranks())
