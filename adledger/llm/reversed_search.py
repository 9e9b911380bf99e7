"""Ranked lexical search the other way round: documents stream past an index of the queries.

The items that are searched for are few, so an inverted index over *their* terms is broadcast. Each
task counts the terms of its documents, looks them up in that index, and keeps the best documents of
every item in a bounded heap. The heaps of all tasks are then merged. Documents are never shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappush, heapreplace
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.storage import staged, table
from adledger.operators.identity import top_k_per_group

BEST = 20
#: Item text in one index, in bytes. More items are searched for in further passes.
INDEX_BYTES = 32 << 20
#: Looked-up (document, item, term) entries that are added up at a time.
ENTRIES = 1 << 20
_UPPER = bytes(range(65, 91))
_BREAKS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_PLAIN = bytes.maketrans(_UPPER + _BREAKS, _UPPER.lower() + b" " * len(_BREAKS))


def terms(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text in order: runs of ASCII letters, digits and all other characters
    beyond ASCII, with only A-Z lower-cased."""
    return text.translate(_PLAIN).split()


@dataclass
class ItemIndex:
    """Which items hold each term, and how often. Postings of term ``t`` start at ``first[t]``."""

    names: dict[bytes, int]
    first: np.ndarray
    item: np.ndarray
    times: np.ndarray
    items: int


def item_index(texts: list[bytes]) -> ItemIndex:
    """Inverted index over the terms of the items' texts; items are numbered as they stand."""
    postings: dict[bytes, list[tuple[int, int]]] = {}
    for number, text in enumerate(texts):
        for term, times in Counter(terms(text)).items():
            postings.setdefault(term, []).append((number, times))
    flat = np.array([p for held in postings.values() for p in held], np.int64).reshape(-1, 2)
    sizes = [len(held) for held in postings.values()]
    return ItemIndex({term: i for i, term in enumerate(postings)},
                     np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]),
                     flat[:, 0].copy(), flat[:, 1].copy(), len(texts))


def _matched(docs: DataFrame, index) -> DataFrame:
    """``doc_id, length, terms, times`` of documents with terms; only terms in the index are kept."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = index.value.names
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                every = terms(text.as_py())
                if every:
                    counts = Counter(t for t in map(names.get, every) if t is not None)
                    rows.append((doc_id, len(every), [*counts], [*counts.values()]))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                    ["doc_id", "length", "terms", "times"])

    text = F.col("text").cast("binary").alias("text")
    return (docs.where("text is not null").select(F.col("doc_id").cast("long"), text)
            .mapInArrow(match, "doc_id long, length long, terms array<int>, times array<long>"))


class _Heaps:
    """The best documents of every item so far: highest score first, then smallest ``doc_id``."""

    def __init__(self, items: int, best: int) -> None:
        self.best = best
        self.held: list[list[tuple[int, int]]] = [[] for _ in range(items)]
        self.least = np.zeros(items, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Offer documents with one row of ``scores`` for all items each."""
        for row, item in zip(*np.nonzero((scores >= self.least) & (scores > 0))):
            entry, heap = (int(scores[row, item]), -int(docs[row])), self.held[item]
            if len(heap) < self.best:
                heappush(heap, entry)
            elif entry > heap[0]:
                heapreplace(heap, entry)
            if len(heap) == self.best:
                self.least[item] = heap[0][0]

    def rows(self) -> list[tuple[int, int, int]]:
        return [(item, -doc, score) for item, heap in enumerate(self.held) for score, doc in heap]


def _searched(matched: DataFrame, index, weights: np.ndarray, documents: int, total: int,
              best: int) -> DataFrame:
    """``item, doc_id, score``: every task's best documents for each item."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = index.value
        heaps, widths = _Heaps(held.items, best), np.diff(held.first)
        for batch in batches:
            docs = batch.column("doc_id").to_numpy()
            sizes = np.diff(batch.column("terms").offsets.to_numpy())
            term = batch.column("terms").flatten().to_numpy()
            times = batch.column("times").flatten().to_numpy()
            norm = 75 + 25 * batch.column("length").to_numpy() * documents // total
            owner = np.repeat(np.arange(len(docs)), sizes)
            gain = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[owner]))
            work = np.cumsum(np.bincount(owner, widths[term], len(docs)) + held.items)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            low = 0
            while low < len(docs):
                done = work[low - 1] if low else 0
                high = max(low + 1, int(np.searchsorted(work, done + ENTRIES, "right")))
                part = slice(starts[low], starts[high])
                count = widths[term[part]]
                entry = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                         + np.repeat(held.first[term[part]], count))
                scores = np.zeros((high - low) * held.items, np.int64)
                np.add.at(scores, np.repeat(owner[part] - low, count) * held.items + held.item[entry],
                          np.repeat(gain[part], count) * held.times[entry])
                heaps.add(docs[low:high], scores.reshape(-1, held.items))
                low = high
        rows = heaps.rows()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             ["item", "doc_id", "score"])

    return matched.mapInArrow(search, "item long, doc_id long, score long")


def _searched_block(docs: DataFrame, items: DataFrame, best: int) -> DataFrame:
    """``item_id, doc_id, score``: candidates among all ``docs`` for the items of one index."""
    spark = docs.sparkSession
    rows = items.collect()
    index = item_index([row.text for row in rows])
    shared = spark.sparkContext.broadcast(index)
    matched = staged(_matched(docs, shared), "matched_terms")
    size = matched.agg(F.count("*"), F.sum("length")).first()
    weights = np.zeros(len(index.names), np.int64)
    for term, held in matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = floor(1000 * log((2 * size[0] + 2) / (2 * held + 1)))
    found = _searched(matched, shared, weights, size[0], size[1] or 1, best)
    names = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)],
                                  f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
    return found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST,
                     index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of each item, highest score first.

    Terms that few documents hold weigh more, and repeated terms of a document add ever less, the
    longer it is. Equal scores are ranked by ``doc_id``. Documents that share no weighing term with an
    item are not returned. Null and empty texts have no terms; rows without a ``doc_id`` or
    ``item_id`` are left out. A repeated ``item_id`` is one item with its texts joined where they
    differ; repeated ``doc_id`` rows are ranked each. Extra columns are ignored; an empty table on
    either side gives no rows.

    The index of all items is broadcast up to ``index_bytes`` of their text; beyond that the items
    are dealt into blocks of about that size, each with its own pass over ``docs``.
    """
    texts = (items.where("item_id is not null").groupBy("item_id")
             .agg(F.concat_ws(" ", F.array_sort(F.collect_set("text"))).cast("binary").alias("text")))
    texts = staged(texts, "search_items")
    size = texts.agg(F.sum(F.length("text") + 64)).first()[0] or 0
    blocks = -(-size // index_bytes) or 1
    docs, found = docs.where("doc_id is not null"), None
    for block in range(blocks):
        some = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        part = _searched_block(docs, some, best)
        found = part if found is None else found.unionByName(part)
    ranked = top_k_per_group(staged(found, "item_heaps"), ["item_id"], [F.desc("score"), F.asc("doc_id")],
                             best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents nearest in words to each ``benchmark`` item, over all of ``documents``."""
    return ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
