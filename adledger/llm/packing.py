"""Mixture-controlled packing of tokenised documents into fixed windows.

Each source is a queue of tokens. In every round a source's deficit grows by its share of one
window, and it sends a quantum of tokens whenever its deficit covers one; what is left over
carries into the next round, window and partition. The round in which a quantum leaves therefore
follows from its place in its queue alone, so all queues are served in parallel, and running
totals turn (round, source) order into positions in one gapless sequence of windows.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.storage import staged, table

CACHED_WORDS = 1_000_000
#: Words, digits and runs of symbols of lower-cased text. The vocabulary never spans two of them.
_WORDS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
#: Signs that Python takes for white space, or lower-cases, in another way than the tokenizer.
_UNLIKE = re.compile("[\x1c-\x1f\u03a3\u0130]")


class WordTokenizer:
    """A ``tokenizers`` file applied to the words of a text, each encoded once and kept.

    This holds for files that compose, lower-case and split texts into words first. Texts with signs on
    which that may differ between libraries are encoded whole, so ids are always those of the file.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.encoder = Tokenizer.from_file(path)
        self.kept: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in
                self.encoder.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit numbers."""
        plain = [not _UNLIKE.search(text) and is_normalized("NFC", text) for text in texts]
        words = [_WORDS.findall(text.lower()) if known else [] for text, known in zip(texts, plain)]
        new = [word for word in set().union(*words) if word not in self.kept]
        if len(self.kept) + len(new) > CACHED_WORDS:
            self.kept.clear()
            new = list(set().union(*words))
        self.kept.update(zip(new, self._encoded(new)))
        kept = self.kept
        return [b"".join([kept[word] for word in found]) if known else self._encoded([text])[0]
                for text, known, found in zip(texts, plain, words)]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker process; later tasks go on with the words it has met."""
    return WordTokenizer(path)


def tokenised(docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """``row_key, doc_id, source, doc_tokens, ids``: each text's ids and a closing ``end_id``.

    Ids are stored as unsigned 16-bit numbers where the vocabulary allows, else 32-bit.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                ids = [x + end for x in tokenizer.encode(part["text"].fillna("").tolist())]
                small = [np.frombuffer(x, "<u4") for x in ids]
                yield pd.DataFrame({
                    "row_key": part["row_key"], "doc_id": part["doc_id"],
                    "source": part["source"], "doc_tokens": [len(x) for x in small],
                    "ids": [_stored(x) for x in small]})

    rows = docs.select(F.monotonically_increasing_id().alias("row_key"),
                       F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    return rows.mapInPandas(
        encode, "row_key long, doc_id long, source string, doc_tokens long, ids binary")


def _stored(ids: np.ndarray) -> bytes:
    """A width byte, then the ids in two or four bytes each."""
    wide = ids.max() > 0xFFFF
    return (b"\4" if wide else b"\2") + ids.astype("<u4" if wide else "<u2").tobytes()


def _loaded(stored: bytes) -> bytes:
    return np.frombuffer(stored, f"<u{stored[0]}", offset=1).astype("<u4").tobytes()


def queue_positions(tokens: DataFrame) -> DataFrame:
    """``row_key, queue, begin, doc_tokens``: where each document starts in its source's queue.

    A queue is summed in hash buckets first, so a source with most of the rows is spread out. There
    are about as many buckets as rows in a full one, which bounds both sums by the root of the rows.
    """
    buckets = int(tokens.count() ** 0.5) + 1
    rows = tokens.select(
        "row_key", "doc_tokens", F.pmod(F.xxhash64("row_key"), F.lit(buckets)).alias("bucket"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("queue"))
    sums = rows.groupBy("queue", "bucket").agg(F.sum("doc_tokens").alias("held"))
    earlier = Window.partitionBy("queue").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sums.select("queue", "bucket",
                          F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("queue", "bucket").orderBy("row_key").rowsBetween(
        Window.unboundedPreceding, 0)
    return (rows.withColumn("upto", F.sum("doc_tokens").over(inside))
            .join(offsets, ["queue", "bucket"])
            .select("row_key", "queue", "doc_tokens",
                    (F.col("offset") + F.col("upto") - F.col("doc_tokens")).alias("begin")))


def _quanta(positions: DataFrame, mixture: dict[str, float] | None, window: int,
            quantum: int) -> DataFrame:
    """Pieces of documents, cut where a quantum ends, each with the time it leaves its queue."""
    totals = positions.groupBy("queue").agg(F.sum("doc_tokens").alias("held"))
    if mixture is None:
        share = F.col("held") / F.sum("held").over(Window.partitionBy())
    else:
        known = F.create_map(*[F.lit(x) for s, w in mixture.items() for x in ("=" + s, float(w))])
        share = F.coalesce(known[F.col("queue")], F.lit(min(mixture.values()) / 100.0))
    grants = totals.select("queue", (share * window).alias("grant"))
    last = F.col("begin") + F.col("doc_tokens") - 1
    turns = (positions.join(grants, "queue")
             .select("row_key", "begin", "doc_tokens", "grant", F.explode(F.sequence(
                 F.floor(F.col("begin") / quantum), F.floor(last / quantum))).alias("turn")))
    low = F.greatest("begin", F.col("turn") * quantum)
    high = F.least(F.col("begin") + F.col("doc_tokens"), (F.col("turn") + 1) * quantum)
    return turns.select("row_key", (low - F.col("begin")).alias("start"),
                        (high - low).alias("length"),
                        ((F.col("turn") + 1) * quantum / F.col("grant")).alias("time"))


def placed_pieces(positions: DataFrame, tokens_total: int, mixture: dict[str, float] | None = None,
                  window: int = 2048, quantum: int = 128) -> DataFrame:
    """``row_key, start, length, sequence_id, offset`` of every piece of every document."""
    windows = tokens_total // window + 1
    span = max(32, int(windows ** 0.5))
    pieces = (_quanta(positions, mixture, window, quantum)
              .withColumn("era", F.floor(F.col("time") / span)))
    sums = pieces.groupBy("era").agg(F.sum("length").alias("sent"))
    earlier = Window.orderBy("era").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("era", F.coalesce(F.sum("sent").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("era").orderBy("time", "row_key", "start").rowsBetween(
        Window.unboundedPreceding, 0)
    at = F.col("base") + F.col("upto") - F.col("length")
    whole = (pieces.withColumn("upto", F.sum("length").over(inside)).join(offsets, "era")
             .select("row_key", "start", "length", at.alias("at"), F.explode(F.sequence(
                 F.floor(at / window), F.floor((at + F.col("length") - 1) / window)))
                 .alias("sequence_id")))
    low = F.greatest("at", F.col("sequence_id") * window)
    high = F.least(F.col("at") + F.col("length"), (F.col("sequence_id") + 1) * window)
    return whole.select("row_key", (F.col("start") + low - F.col("at")).alias("start"),
                        (high - low).alias("length"), "sequence_id",
                        (low - F.col("sequence_id") * window).alias("offset"))


def pack(docs: DataFrame, tokenizer_path: str, mixture: dict[str, float] | None = None,
         window: int = 2048, quantum: int = 128, end_id: int = 1) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``mixture`` maps sources to target weights; by default each source's share of all tokens, so
    every window mirrors the corpus and all queues end together. Sources it does not name are
    served slowly and, like any queue that outlasts the others, fill the last windows. Every
    window but the last is full. Null and empty texts give one piece that holds ``end_id``; a null
    source is a queue of its own; repeated rows are packed each; extra columns are ignored; an
    empty table gives no rows.
    """
    tokens = staged(tokenised(docs, tokenizer_path, end_id), "tokens")
    positions = staged(queue_positions(tokens), "queues")
    total = positions.agg(F.coalesce(F.sum("doc_tokens"), F.lit(0))).first()[0]
    by_row = (placed_pieces(positions, total, mixture, window, quantum)
              .groupBy("row_key").agg(F.collect_list(F.struct(
                  "start", "length", "sequence_id", "offset")).alias("pieces")))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, n, stored, pieces in zip(batch["doc_id"], batch["doc_tokens"],
                                                 batch["ids"], batch["pieces"]):
                ids = memoryview(_loaded(stored))
                out += [(doc_id, p["start"], p["length"],
                         zlib.crc32(ids[4 * p["start"]:4 * (p["start"] + p["length"])]), n,
                         p["sequence_id"], p["offset"]) for p in pieces]
            yield pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32",
                                             "doc_tokens", "sequence_id", "offset"])

    # The pieces grow with the corpus, so they are never broadcast.
    return (tokens.select("row_key", "doc_id", "doc_tokens", "ids")
            .join(by_row.hint("merge"), "row_key")
            .mapInPandas(digests, "doc_id long, start long, length long, ids_crc32 long, "
                                  "doc_tokens long, sequence_id long, offset long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed into windows of 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(table(spark, folder, "documents"), path)
