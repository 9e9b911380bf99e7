"""Collocations: phrases whose words stand together more often than their parts suggest.

All phrase counts come from one weighted de Bruijn graph per language. Its edges are the longest
phrases counted (four words), each leading from its first three words to its last three. Every word
of a text starts one edge, or, near the end of a piece, one shorter remainder. How often a shorter
phrase occurs is then the flow out of its node plus the remainders that end there, so shorter phrases
are never counted in the texts.

Most edges occur once and cannot matter. A first pass over the texts counts pairs of neighbouring
words by hash; pieces are then cut where a pair is too rare to lie in any phrase that is looked for.
That keeps every count that is returned exact. The frequent pairs are passed to the tasks as a bit
map of fixed size: pairs that share a bit only leave more edges to count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.storage import staged, table
from adledger.llm.texthash import mix, powers
from adledger.operators.identity import top_k_per_group

LONGEST = 4
LEAST_COUNT = 30
BEST = 2000
#: A phrase is dropped when a longer one around it holds this share of its occurrences, in percent.
COVERED = 80
#: Bits of the map of frequent pairs.
MAP_BITS = 1 << 27
SLICE_BYTES = 1 << 20
HELD_PAIRS = 1 << 21
HELD_EDGES = 3 << 17
_UPPER, _ENDS = bytes(range(65, 91)), b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(_UPPER + _ENDS + b"\t", _UPPER.lower() + b"\n" * len(_ENDS) + b" ")


def _slices(texts: list[bytes]) -> Iterator[bytes]:
    """The texts in plain form, pieces on lines of their own, in slices cut between pieces."""
    data = b"\n".join(text.translate(_PLAIN) for text in texts)
    low = 0
    while low < len(data):
        high = data.find(b"\n", low + SLICE_BYTES)
        high = len(data) if high < 0 else high
        yield data[low:high]
        low = high + 1


def _pairs(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word with its next one, and whether both stand in one piece."""
    letters = np.frombuffer(data, np.uint8)
    inside = (letters != 32) & (letters != 10)
    edge = np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if len(first) < 2:
        return np.empty(0, np.uint64), np.empty(0, bool)
    length = last - first
    begin = np.cumsum(length) - length
    place = np.arange(begin[-1] + length[-1]) - np.repeat(begin, length)
    words = np.add.reduceat((letters[inside] + np.uint64(1)) * powers(place), begin)
    words = mix(words + length.astype(np.uint64))
    line = np.searchsorted(np.flatnonzero(letters == 10), first)
    return mix(words[:-1] * np.uint64(3) + words[1:]), line[1:] == line[:-1]


def _frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """The map of pairs that occur ``least`` times or more, packed into bytes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            pair, times = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(times)],
                                              ["pair", "times"])

        for batch in batches:
            for data in _slices(batch.column("text").to_pylist()):
                pairs, joined = _pairs(data)
                held.append(pairs[joined])
                if sum(map(len, held)) > HELD_PAIRS:
                    yield counted()
        if held:
            yield counted()

    bit = F.pmod("pair", F.lit(MAP_BITS)) + 1
    rows = (texts.select("text").mapInArrow(count, "pair long, times long")
            .groupBy("pair").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
            .groupBy(F.bitmap_bucket_number(bit).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    out = np.zeros(MAP_BITS // 8, np.uint8)
    for part, bits in rows:
        out[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def _started(data: bytes, frequent: np.ndarray) -> list[bytes]:
    """For each word, the edge or remainder that starts there: it and up to three words after it."""
    words = data.split()
    pairs, joined = _pairs(data)
    bits = pairs % np.uint64(MAP_BITS)
    joined &= (frequent[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).view(bool)
    more = np.zeros(len(words) + LONGEST - 1, bool)
    more[:len(joined)] = joined
    last, on = np.arange(len(words)), np.ones(len(words), bool)
    for step in range(LONGEST - 1):
        on &= more[step:step + len(words)]
        last += on
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1]).tolist()
    line = b" ".join(words)
    return [line[a:b] for a, b in zip(starts, ends[last].tolist())]


def _edges(texts: DataFrame, frequent) -> DataFrame:
    """``lang, phrase, times`` of edges and remainders over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, times in held.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]).take(pa.array(np.zeros(len(times), np.int64))),
                     pa.array([*times], pa.binary()), pa.array([*times.values()], pa.int64())],
                    ["lang", "phrase", "times"])
            held.clear()

        for batch in batches:
            groups: dict[str, list[bytes]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                groups.setdefault(lang, []).append(text)
            for lang, some in groups.items():
                for data in _slices(some):
                    started = _started(data, frequent.value)
                    if started:
                        held.setdefault(lang, Counter()).update(started)
                    if sum(map(len, held.values())) > HELD_EDGES:
                        yield from counted()
        yield from counted()

    rows = texts.mapInArrow(count, "lang string, phrase binary, times long")
    return rows.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(
        F.sum("times").alias("times"))


def _words(phrase: str):
    return F.length(phrase) - F.length(F.replace(F.col(phrase), F.lit(" "))) + 1


def phrase_graph(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, words, times`` of phrases of one to four words, and ``lang, n``: all words.

    Phrases of two words or more are there when they occur at least ``least`` times, and then with
    them every part of theirs. Counts are exact.
    """
    texts = docs.where("length(text) > 0").select(F.coalesce("lang", F.lit("und")).alias("lang"),
                                                  F.col("text").cast("binary").alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, least))
    started = staged(_edges(texts, frequent).withColumn("words", _words("phrase")), "graph_edges")
    total = started.groupBy("lang").agg(F.sum("times").alias("n"))
    flow = started.where(F.col("words") == LONGEST).select("lang", "phrase", "times")
    levels = [flow]
    for words in range(LONGEST - 1, 0, -1):
        out = flow.select("lang", F.substring_index("phrase", " ", words).alias("phrase"), "times")
        ends = started.where(F.col("words") == words).select("lang", "phrase", "times")
        flow = out.unionByName(ends).groupBy("lang", "phrase").agg(F.sum("times").alias("times"))
        if words > 1:
            flow = staged(flow, "graph_flow")
        levels.append(flow)
    kept = [level.where(F.col("times") >= least).withColumn("words", F.lit(LONGEST - i))
            for i, level in enumerate(levels)]
    phrases = kept[0]
    for level in kept[1:]:
        phrases = phrases.unionByName(level)
    return staged(phrases, "phrases"), staged(total, "word_totals")


def passages(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, passage``: each edge on a compacted path, with the words of the whole path.

    Two edges follow each other on a path when every occurrence of the node between them comes from
    the one and goes on with the other. Each edge first points to the one before it; doubling the
    pointers finds the start of a path of any length in a logarithmic number of rounds.
    """
    edges = phrases.where(F.col("words") == LONGEST).select("lang", "phrase", "times")
    nodes = phrases.where(F.col("words") == LONGEST - 1).select(
        "lang", F.col("phrase").alias("node"), "times")
    before = edges.select("lang", F.col("phrase").alias("before"), "times",
                          F.substring_index("phrase", " ", 1 - LONGEST).alias("node"))
    after = edges.select("lang", "phrase", "times",
                         F.substring_index("phrase", " ", LONGEST - 1).alias("node"))
    steps = before.join(nodes, ["lang", "node", "times"]).join(after, ["lang", "node", "times"])
    found = staged(edges.select("lang", "phrase").join(steps.select("lang", "phrase", "before"),
                                                       ["lang", "phrase"], "left")
                   .select("lang", "phrase", F.coalesce("before", "phrase").alias("start"),
                           F.when(F.col("before").isNull(), 0).otherwise(1).cast("long").alias("place")),
                   "path_pointers")
    while True:
        far = found.where("place > 0").select("lang", F.col("phrase").alias("start"),
                                              F.col("start").alias("farther"), F.col("place").alias("more"))
        moved = found.join(far, ["lang", "start"], "left")
        if moved.where("farther is not null").isEmpty():
            break
        found = staged(moved.select("lang", "phrase", F.coalesce("farther", "start").alias("start"),
                                    (F.col("place") + F.coalesce("more", F.lit(0))).alias("place")),
                       "path_pointers")
    ends = F.struct("place", F.substring_index("phrase", " ", -1).alias("word"))
    paths = (found.where("place > 0").groupBy("lang", "start")
             .agg(F.array_sort(F.collect_list(ends)).alias("ends"))
             .select("lang", "start", F.concat_ws(" ", "start", "ends.word").alias("passage")))
    return found.join(paths, ["lang", "start"]).select("lang", "phrase", "passage")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST,
                 covered: int = COVERED) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score, passage``: the ``best`` phrases of each language.

    Phrases have two to four words and occur ``a`` >= ``least`` times within pieces, which end at
    punctuation and line ends; A-Z are lower-cased. A phrase is cut where its parts, with ``l`` and
    ``r`` occurrences, bind least: ``score`` is 2,000,000 a / (l + r), rounded down, 1,000,000 for words
    that never stand apart. Phrases that a longer one around them covers by ``covered`` percent are
    left out. ``n`` counts all words of the language. ``passage`` is the longer text that a phrase only
    ever occurs in, or null.

    Null and empty texts have no words, a null ``lang`` is ``und``, repeated rows count each time, texts
    of any length are read whole. Other columns are ignored; an empty table gives no rows.
    """
    phrases, total = phrase_graph(docs, least)
    counts = phrases.select("lang", "phrase", "times")
    longer = phrases.where("words > 2")
    inner = [F.substring_index(F.substring_index("phrase", " ", first + size), " ", -size)
             for size in range(2, LONGEST) for first in range(LONGEST - size + 1)]
    spans = [first + size for size in range(2, LONGEST) for first in range(LONGEST - size + 1)]
    sizes = [size for size in range(2, LONGEST) for first in range(LONGEST - size + 1)]
    inside = F.array(*[F.when((F.col("words") >= span) & (F.col("words") > size), text)
                       for text, span, size in zip(inner, spans, sizes)])
    around = (longer.select("lang", "times", F.explode(F.array_distinct(F.array_compact(inside)))
                            .alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("times").alias("around")))
    share = F.coalesce("around", F.lit(0)).cast("decimal(20,0)") * 100
    alone = (phrases.where("words > 1").join(around, ["lang", "phrase"], "left")
             .where(share < F.col("times").cast("decimal(20,0)") * covered).drop("around"))
    cuts = alone.select("lang", "phrase", F.col("times").alias("a"),
                        F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"), "words")
    parts = (cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
             .withColumn("rest", F.expr("substring_index(phrase, ' ', cut - words)"))
             .join(counts.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")),
                   ["lang", "first"])
             .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")),
                   ["lang", "rest"]))
    score = F.expr("2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)")
    scored = (parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r"))
                                                       .alias("least"))
              .select("lang", "phrase", "a", "least.l", "least.r", "least.score"))
    ranked = top_k_per_group(staged(scored, "scored_phrases"), ["lang"],
                             [F.desc("score"), F.desc("a"), F.asc("phrase")], best)
    return (ranked.join(passages(phrases), ["lang", "phrase"], "left").join(total, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score", "passage"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of each language over the ``documents`` table."""
    return collocations(table(spark, folder, "documents"))
