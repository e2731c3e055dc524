"""SentencePiece encoding and decoding as a shortest path through a transducer.

The transducer of a byte-pair model reads characters and writes pieces.  Its state
is the last piece written.  A piece may follow another at no extra weight if the
two stay apart when they are merged by rank; if not, the weight of the step is
infinite.  A character that no piece holds is written as its UTF-8 bytes.  Composed
with an input, this gives a lattice in which only the model's own segmentation has
a finite weight, and the shortest path in the tropical semiring (least sum) finds it.

Words recur, so each task keeps the paths of the words it has seen.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as model_file

from ledgerpoint.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
CACHED_WORDS = 1_000_000
# Kinds of pieces in a model file.
NORMAL, BYTE = 1, 6


class UnitPaths(dict):
    """Ids of each stretch of text, as 32-bit numbers; forgotten when there are too many."""

    def __init__(self, transducer: "PieceTransducer"):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, unit: str) -> bytes:
        path = np.array(self.transducer.shortest_path(unit), dtype=np.int32).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(unit) <= 64:
            self[unit] = path
        return path


class PieceTransducer:
    """Encoder and decoder compiled from the bytes of a model file."""

    def __init__(self, model: bytes):
        proto = model_file.ModelProto.FromString(model)
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or proto.normalizer_spec.precompiled_charsmap:
            raise ValueError("only byte-pair models that leave characters as they are can be compiled")
        self.prefix = proto.normalizer_spec.add_dummy_prefix
        self.collapse = proto.normalizer_spec.remove_extra_whitespaces
        kinds = [piece.type for piece in proto.pieces]
        self.pieces = [piece.piece if kind == NORMAL else "" for piece, kind in zip(proto.pieces, kinds)]
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if piece}
        self.scores = {piece.piece: piece.score for piece, kind in zip(proto.pieces, kinds) if kind == NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, (p, kind) in enumerate(zip(proto.pieces, kinds)) if kind == BYTE}
        self.written = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for value, i in self.byte_ids.items():
            self.written[i] = bytes([value])
        # Length of the longest piece that starts with these two characters.
        self.reach: dict[str, int] = {}
        for piece in self.ids:
            self.reach[piece[:2]] = max(self.reach.get(piece[:2], 0), len(piece))
        self.unit = re.compile(unit_pattern(self.ids), re.DOTALL)
        self.paths = UnitPaths(self)
        self.apart: dict[str, dict[str, bool]] = {}
        self.edges: dict[str, tuple[list, list]] = {}

    def encode(self, text: str) -> np.ndarray:
        if self.collapse:
            text = re.sub(" +", " ", text.strip(" "))
        if not text:
            return np.empty(0, dtype=np.int32)
        text = text.replace(" ", SPACE)
        units = self.unit.findall(SPACE + text if self.prefix else text)
        return np.frombuffer(b"".join(map(self.paths.__getitem__, units)), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text

    def shortest_path(self, unit: str) -> list[int]:
        """Pieces on the path of weight 0 through the lattice of one unit.

        Weights are 0 or infinite, so the first complete path without an infinite
        step is the shortest.  Longer pieces are tried first, and a state from which
        no path goes on isn't entered again.
        """
        size, at, path, lost = len(unit), 0, [""], set()
        end = min(size, self.reach.get(unit[:2], 1))
        while at < size:
            last, piece = path[-1], ""
            apart = self.apart.get(last) or self.apart.setdefault(last, {})
            while end > at:
                piece = unit[at:end]
                if piece in self.ids or end == at + 1:
                    allowed = apart.get(piece)
                    if allowed is None:
                        allowed = apart[piece] = self.stay_apart(last, piece)
                    if allowed and (not lost or (end, piece) not in lost):
                        break
                end -= 1
            if end > at:
                path.append(piece)
                at = end
                end = min(size, at + self.reach.get(unit[at:at + 2], 1))
            else:
                lost.add((at, last))
                end = at - 1
                at -= len(path.pop())
        ids: list[int] = []
        for piece in path[1:]:
            ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
        return ids

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging by rank leaves exactly these two pieces of their joint text.

        While each piece grows from its characters, only the parts at the border can
        join across it.  They do if that merge is due before the next one on either side.
        """
        heads = self.growth(right)[0]
        if not left or not heads:
            return bool(heads)
        ends = self.growth(left)[1]
        i = j = 0
        while True:
            across = self.scores.get(ends[i][0] + heads[j][0], -np.inf)
            next_end = ends[i + 1][1] if i + 1 < len(ends) else -np.inf
            next_head = heads[j + 1][1] if j + 1 < len(heads) else -np.inf
            if across > next_end and across >= next_head:
                return False
            if next_end == next_head == -np.inf:
                return True
            if next_end >= next_head:
                i += 1
            else:
                j += 1

    def growth(self, piece: str) -> tuple[list[tuple[str, float]], list[tuple[str, float]]]:
        """First and last part of ``piece`` as it is merged, each with the score at which it forms.

        A part forms no earlier than the parts it is made of.  Both lists are empty if
        merging doesn't end in the whole piece.
        """
        if piece in self.edges:
            return self.edges[piece]
        parts, due = list(piece), np.inf
        heads, ends = [(parts[0], due)], [(parts[-1], due)]
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                heads, ends = [], []
                break
            at, due = scores.index(best), min(due, best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                heads.append((parts[0], due))
            if at == len(parts) - 1:
                ends.append((parts[-1], due))
        self.edges[piece] = heads, ends
        return heads, ends


def unit_pattern(pieces: dict[str, int]) -> str:
    """Pattern for stretches of text that can be encoded one by one, since no piece reaches across two.

    A stretch ends before a space and after a word, as far as the model's pieces allow it.
    """
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
        return ".+"
    letter, other = r"[^\W_]", rf"(?:[^\w{SPACE}]|_)"
    # Letters that some piece joins to a following sign; a word that ends in one goes on.
    joined = {found for piece in pieces for found in re.findall(rf"{letter}(?=[\W_])", piece)}
    more = f"(?:(?<=[{''.join(sorted(joined))}]){other}+{letter}*)*" if joined else ""
    return f"{SPACE}*{other}*{letter}+{more}|{SPACE}*{other}+|{SPACE}+"


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Piece ids of every document's whole text.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``ids``, ``n_ids`` and
    ``restored`` (whether decoding gives the text back).  NULL counts as empty and has no ids.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = PieceTransducer(model)
        for batch in batches:
            # A few texts at a time: ids take more room than the text they stand for.
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                texts = [text.as_py() or "" for text in part.column("text")]
                ids = [transducer.encode(text) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(list(map(len, ids)), pa.int64()),
                     pa.array([transducer.decode(row.tolist()) == text for row, text in zip(ids, texts)])],
                    ["doc_id", "ids", "n_ids", "restored"])

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, ids array<int>, n_ids long, restored boolean")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Texts of ``doc_id`` and ``ids``; NULL ids give an empty text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = PieceTransducer(model)
        for batch in batches:
            texts = [transducer.decode(ids.as_py() or []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(texts, pa.string())],
                                             ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def run_encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as piece ids, by the model file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return encode_documents(read_table(spark, data_dir, "documents"), file.read())
