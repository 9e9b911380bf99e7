"""SentencePiece encoding and decoding by shortest paths through a weighted transducer.

A model file is compiled into a transducer: its normaliser, an arc for each piece, and arcs that
spell out characters no piece covers in bytes. Composed with a text it is a lattice whose shortest
path in the tropical semiring (costs add up, the least total wins) is the encoding. Unigram models
weigh arcs by piece. In BPE models a sequence of pieces is valid exactly when no merge crosses any
two neighbours, so pairs that would have merged otherwise cost infinity and one path remains.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.storage import table

BLANK = "▁"
CACHED_WORDS = 400_000
SHARED_LETTERS = 48
UNKNOWN_COST = 10.0
INFINITE = float("inf")


class PieceTransducer:
    """The transducer of one SentencePiece model file (BPE or unigram)."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
        self.normaliser = SentencePieceProcessor(model_file=path)
        model = ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        self.merging = model.trainer_spec.model_type == TrainerSpec.BPE
        self.prefixed = model.normalizer_spec.add_dummy_prefix
        kinds = ModelProto.SentencePiece
        self.arcs, self.byte_ids, self.unknown = {}, {}, model.trainer_spec.unk_id
        self.output = []
        for number, piece in enumerate(model.pieces):
            text = piece.piece
            self.output.append(text.replace(BLANK, " ").encode())
            if piece.type == kinds.BYTE:
                self.byte_ids[int(text[3:-1], 16)] = number
                self.output[-1] = bytes([int(text[3:-1], 16)])
            elif piece.type in (kinds.CONTROL, kinds.UNKNOWN):
                self.output[-1] = b"" if piece.type == kinds.CONTROL else " ⁇ ".encode()
            elif piece.type != kinds.UNUSED:
                self.arcs[text] = (number, -piece.score)
        self.dearest = max((cost for _, cost in self.arcs.values()), default=0.0) + UNKNOWN_COST
        self.longest = max(map(len, self.arcs), default=1)
        self.begins = {p[:n] for p in self.arcs for n in range(1, len(p) + 1)}
        joined = any(BLANK in p.lstrip(BLANK) for p in self.arcs)
        self.words = re.compile(r"(?s).+" if joined else f"{BLANK}*[^{BLANK}]+|{BLANK}+")
        self.apart: dict[tuple[str, str], bool] = {}
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.joined_last = ("", "")
        self.lasts: dict[str, str] = {}
        self.kept: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """Pieces of a short string when neighbours merge in order of their scores."""
        parts = list(text)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        queue = []

        def offer(left: int) -> None:
            right = after[left] if left >= 0 else len(parts)
            if right < len(parts) and parts[left] + parts[right] in self.arcs:
                both = parts[left] + parts[right]
                heapq.heappush(queue, (self.arcs[both][1], left, right, both))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, left, right, both = heapq.heappop(queue)
            if parts[left] and parts[right] and after[left] == right \
                    and parts[left] + parts[right] == both:
                self.joined_last = parts[left], parts[right]
                parts[left], parts[right] = both, ""
                after[left] = after[right]
                if after[left] < len(parts):
                    before[after[left]] = left
                offer(before[left])
                offer(left)
        return [p for p in parts if p]

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge made ``piece``; None if merging never arrives at it."""
        if piece not in self.halves:
            made = self._merged(piece)
            self.halves[piece] = (self.joined_last if len(made) == 1 else None)
        return self.halves[piece]

    def _fits(self, left: str, right: str) -> bool:
        """Whether two pieces may stand side by side; otherwise their pair costs infinity.

        Undoes the merges at their common edge, latest first, and looks at each stage for a merge
        across the edge that would have come earlier.
        """
        if (left, right) in self.apart:
            return self.apart[left, right]
        if len(self.apart) > 2 * CACHED_WORDS:
            self.apart.clear()
        known = len(right) == 1 or self._halves(right) is not None
        a, b, limit = left, right, INFINITE
        while known and a:
            if a + b in self.arcs and self.arcs[a + b][1] < limit:
                known = False
            made_a = self.arcs[a][1] if len(a) > 1 else -1.0
            made_b = self.arcs[b][1] if len(b) > 1 else -1.0
            if len(a) == len(b) == 1:
                break
            if made_a > made_b:
                limit, a = made_a, self._halves(a)[1]
            else:
                limit, b = made_b + 0.5, self._halves(b)[0]
        self.apart[left, right] = known
        return known

    def shortest_path(self, text: str) -> list[int]:
        """Piece numbers along the shortest path through the lattice of a normalised string."""
        if self.merging:
            if not text.strip(BLANK):
                return self._numbers(self._merged(text))
            return self._numbers(self._free_path(text) if len(text) > SHARED_LETTERS
                                 else self._shared_path(text))
        costs, last = [0.0] + [INFINITE] * len(text), [(0, "")] + [None] * len(text)
        for start in range(len(text)):
            if costs[start] == INFINITE:
                continue
            end = start + 1
            while end <= len(text) and text[start:end] in self.begins:
                piece = text[start:end]
                if piece in self.arcs:
                    cost = costs[start] + self.arcs[piece][1]
                    if cost < costs[end]:
                        costs[end], last[end] = cost, (start, piece)
                end += 1
            if text[start] not in self.arcs and costs[start] + self.dearest < costs[start + 1]:
                costs[start + 1] = costs[start] + self.dearest
                last[start + 1] = (start, text[start])
        out, at = [], len(text)
        while at:
            at, piece = last[at]
            out.append(piece)
        return self._numbers(out[::-1])

    def _shared_path(self, text: str) -> list[str]:
        """The free path of a word, put together from those of shorter words seen before."""
        out = []
        while text:
            out.append(self.lasts.get(text) or self._last_piece(text))
            text = text[:-len(out[-1])]
        return out[::-1]

    def _last_piece(self, text: str) -> str:
        """Where the free path to the end of ``text`` comes from: one piece for each prefix."""
        arcs, lasts, size = self.arcs, self.lasts, len(text)
        for at in range(max(0, size - self.longest), size):
            piece = text[at:]
            if piece in arcs or at == size - 1:
                before = text[:at]
                left = lasts.get(before) or self._last_piece(before) if at else ""
                known = self.apart.get((left, piece))
                if self._fits(left, piece) if known is None else known:
                    break
        lasts[text] = piece
        return piece

    def _free_path(self, text: str) -> list[str]:
        """The one path without an infinite pair, looked for depth first from the longest arcs.

        Each position has at most one free path to it, so a position that leads nowhere once is
        never entered again and the search stays linear.
        """
        arcs, fits, size, longest = self.arcs, self._fits, len(text), self.longest
        out, at, end, left, dead = [], 0, min(len(text), self.longest), "", set()
        while at < size:
            while end > at:
                piece = text[at:end]
                if (piece in arcs or end == at + 1) and end not in dead and fits(left, piece):
                    break
                end -= 1
            if end > at:
                out.append(piece)
                left, at, end = piece, end, min(size, end + longest)
            else:
                dead.add(at)
                end = at - 1
                at -= len(out.pop())
                left = out[-1] if out else ""
        return out

    def _numbers(self, pieces: list[str]) -> list[int]:
        """Piece numbers, with characters that no piece covers spelled in bytes."""
        out = []
        for piece in pieces:
            if piece in self.arcs:
                out.append(self.arcs[piece][0])
            elif self.byte_ids:
                out += [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out

    def encode(self, text: str) -> np.ndarray:
        """Piece numbers of a text; the paths of words seen before are looked up."""
        kept = self.kept
        words = self.words.findall(self.normaliser.normalize(text))
        for word in words:
            if word not in kept:
                if len(self.lasts) > 2 * CACHED_WORDS:
                    self.lasts.clear()
                if len(kept) > CACHED_WORDS:
                    kept.clear()
                    return self.encode(text) if len(set(words)) < CACHED_WORDS else np.array(
                        [i for w in words for i in self.shortest_path(w)], np.int32)
                kept[word] = np.array(self.shortest_path(word), np.int32).tobytes()
        return np.frombuffer(b"".join([kept[w] for w in words]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that a sequence of piece numbers stands for."""
        output = self.output
        text = b"".join([output[i] for i in ids.tolist()]).decode("utf-8", "replace")
        return text[1:] if self.prefixed and text.startswith(" ") else text


@lru_cache(maxsize=2)
def transducer_of(path: str) -> PieceTransducer:
    """The compiled transducer of a model file, kept by the process for its next tasks."""
    return PieceTransducer(path)


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """One row per document: ``doc_id, ids, n_ids, restored``.

    ``restored`` tells whether decoding gives the text back; models that normalise can change it.
    Null and empty texts have no ids and count as restored. Repeated rows are each encoded; extra
    columns are ignored; an empty table gives no rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = transducer_of(model_path)
        for whole in batches:
            for low in range(0, whole.num_rows, 500):
                batch = whole.slice(low, 500)
                texts = [x or "" for x in batch.column("text").to_pylist()]
                ids = [transducer.encode(x) for x in texts]
                ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                    pa.array(np.diff(ends).astype(np.int64)),
                    pa.array([transducer.decode(i) == t for i, t in zip(ids, texts)])],
                    ["doc_id", "ids", "n_ids", "restored"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, ids array<int>, n_ids long, restored boolean")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of every text of the ``documents`` table under a 32,000-piece BPE model."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded(table(spark, folder, "documents"), path)
