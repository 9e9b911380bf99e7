"""Near duplicates by SimHash: fingerprints of texts, linked by a self-join of a binary trie.

A fingerprint has a bit set where over half of the text's shingle hashes have it set, so alike texts
differ in few bits. Fingerprints stand in a trie by their bits. The join walks pairs of nodes
together, from each node paired with itself down to the fingerprints, counts the bits in which the
two prefixes differ, and leaves a pair as soon as that count exceeds the allowed errors.

The walk is spread by its error-free beginnings. The bits are cut into more parts than errors are
allowed, so two linked fingerprints agree on some parts entirely; one trie for each choice of parts
puts those bits first. Linked fingerprints then lie below one node of some trie, and the nodes at
that depth are walked independently of each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.components import components
from adledger.llm.storage import staged, table

SHINGLE = 4
ERRORS = 4
SEED = 42
BITS = 64
#: Fingerprints that one task walks at most.
UNIT = 1 << 14
#: Nodes with this many fingerprints are compared one by one, and so many node pairs at a time.
LEAF, FRONTIER = 8, 1 << 14


def fingerprint(text: bytes, size: int = SHINGLE) -> int:
    """The fingerprint of a UTF-8 text; 0 without words.

    Letters A-Z are lower-cased and words end at ASCII white space. Every run of ``size`` words
    counts, repeated ones again; a text with fewer words is one run.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in ends)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1:])]
                      or [digest(joined, SEED)], np.uint64)
    held = np.zeros(BITS, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        part = hashes[low:low + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        held += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * held > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_id, print``: the fingerprint of each row's text as a signed long; 0 for null texts."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(x.as_py(), size) for x in batch.column("text")),
                                 np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "print"])

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return (docs.select(F.col("doc_id").cast("long"), text.alias("text"))
            .mapInArrow(compute, "doc_id long, print long"))


def _widths(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How many of the last bits vary among sorted ``values[low:high]``."""
    x = values[low] ^ values[high - 1]
    for step in (1, 2, 4, 8, 16, 32):
        x |= x >> np.uint64(step)
    return np.bitwise_count(x).astype(np.uint64)


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Class of every member once members ``a`` and ``b`` are linked; classes are least members."""
    while len(a):
        one, two = root[a], root[b]
        apart = one != two
        a, b, one, two = a[apart], b[apart], one[apart], two[apart]
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root[root] != root).any():
            root = root[root]
    return root


def trie_classes(values: np.ndarray, lead: int, errors: int = ERRORS) -> np.ndarray:
    """For each of the sorted, distinct ``values``, the first member of its class.

    Classes connect values that agree on the first ``lead`` bits and differ in at most ``errors``
    others. A trie node is a range of the sorted values, and splits at the first bit that varies.
    """
    root = np.arange(len(values))
    tops = values >> np.uint64(BITS - lead) if lead else np.zeros(len(values), np.uint64)
    low = np.flatnonzero(np.concatenate([[True], tops[1:] != tops[:-1]]))
    high = np.append(low[1:], len(values))
    many = high - low > 1
    stack = [np.stack([low[many], high[many], low[many], high[many]])]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            stack.append(pairs[:, FRONTIER:])
            pairs = pairs[:, :FRONTIER]
        wide_a, wide_b = _widths(values, *pairs[:2]), _widths(values, *pairs[2:])
        prefix = (values[pairs[0]] ^ values[pairs[2]]) >> np.minimum(np.maximum(wide_a, wide_b),
                                                                    np.uint64(BITS - 1))
        near = np.bitwise_count(prefix) <= errors
        pairs, wide_a, wide_b = pairs[:, near], wide_a[near], wide_b[near]
        size_a, size_b = pairs[1] - pairs[0], pairs[3] - pairs[2]
        leaf = (size_a <= LEAF) & (size_b <= LEAF)
        if leaf.any():
            held = (size_a * size_b)[leaf]
            place = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
            across = np.repeat(size_b[leaf], held)
            a = np.repeat(pairs[0][leaf], held) + place // across
            b = np.repeat(pairs[2][leaf], held) + place % across
            linked = (np.bitwise_count(values[a] ^ values[b]) <= errors) & (root[a] != root[b])
            root = _merge(root, a[linked], b[linked])
        pairs, wide_a, wide_b = pairs[:, ~leaf], wide_a[~leaf], wide_b[~leaf]
        if not pairs.shape[1]:
            continue
        own = pairs[0] == pairs[2]
        swap = wide_b > wide_a
        pairs[:, swap] = pairs[:, swap][[2, 3, 0, 1]]
        wide = np.maximum(wide_a, wide_b) - np.uint64(1)
        middle = np.searchsorted(values, (values[pairs[1] - 1] >> wide) << wide)
        one = np.stack([pairs[0], middle, pairs[2], pairs[3]])
        two = np.stack([middle, pairs[1], pairs[2], pairs[3]])
        # A node paired with itself: each half with itself, and one half with the other.
        one[3, own], two[2, own] = middle[own], middle[own]
        both = np.stack([pairs[0], middle, middle, pairs[1]])[:, own]
        stack.append(np.concatenate([one, two, both], axis=1))
    return root


def _tries(print_: Column, errors: int, free: int) -> tuple[Column, int]:
    """The fingerprint's place in each trie, and how many bits lead there without an error.

    The bits are cut into ``errors + free`` parts, of which each trie puts ``free`` others first.
    """
    parts = errors + free
    cuts = [BITS * i // parts for i in range(parts + 1)]
    spans = list(zip(cuts, cuts[1:]))
    places = []
    for first in combinations(spans, free):
        place, left = F.lit(0).cast("long"), BITS
        for low, high in [*first, *(s for s in spans if s not in first)]:
            left -= high - low
            bits = F.shiftrightunsigned(print_, low).bitwiseAND(F.lit((1 << (high - low)) - 1))
            place = place.bitwiseOR(F.shiftleft(bits, left))
        places.append(place)
    return F.array(*places), free * (BITS // parts)


def fingerprint_links(prints: DataFrame, errors: int = ERRORS, unit: int = UNIT) -> DataFrame:
    """``doc_id, centre``: links that connect all rows whose fingerprints differ in few bits.

    ``prints`` has one row, ``doc_id, print``, for each distinct fingerprint. Where more than
    ``unit`` of them lie below one node, they are dealt into parts and every two parts are walked
    together, so a task holds at most about ``unit`` fingerprints and none is left out.
    """
    count = prints.count()
    free = 1
    while count >> (free * (BITS // (errors + free))) > unit // 4:
        free += 1
    places, lead = _tries(F.col("print"), errors, free)
    rows = (prints.select("doc_id", F.posexplode(places).alias("trie", "place"))
            .withColumn("node", F.shiftrightunsigned("place", BITS - lead)))
    half = unit // 2
    held = rows.groupBy("trie", "node").agg(F.count("*").alias("held")).where("held > 1")
    parts = F.when(F.col("held") > unit, F.ceil(F.col("held") / half)).otherwise(1).cast("int")
    part = F.pmod(F.xxhash64("place"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1),
                      lambda other: (other != F.col("part")) | (F.col("parts") == 1))
    meets = F.transform(others, lambda other: F.struct(F.least("part", other),
                                                       F.greatest("part", other)))
    spread = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("node"), F.lit(-(-count // half)))) \
        .otherwise(F.xxhash64("node", "meet"))
    dealt = (rows.join(held, ["trie", "node"]).withColumn("parts", parts).withColumn("part", part)
             .select("trie", "node", "place", "doc_id", "parts", F.explode(meets).alias("meet"))
             .select("trie", spread.alias("unit"), "place", "doc_id"))

    def walk(group: pa.Table) -> pa.Table:
        values = group.column("place").to_numpy().view(np.uint64)
        order = np.argsort(values)
        ids = group.column("doc_id").to_numpy()[order]
        root = trie_classes(values[order], lead, errors)
        linked = root != np.arange(len(root))
        return pa.table({"doc_id": ids[linked], "centre": ids[root[linked]]})

    return dealt.groupBy("trie", "unit").applyInArrow(walk, "doc_id long, centre long")


def fingerprint_classes(docs: DataFrame, errors: int = ERRORS, size: int = SHINGLE) -> DataFrame:
    """``doc_id, fingerprint, component_id``: one row per row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest ``doc_id`` reachable
    over fingerprints that differ in at most ``errors`` bits. Null, empty and blank texts have
    fingerprint zero, which links like any other. Rows without a ``doc_id`` are left out; repeated
    ones each keep their row. Extra columns are ignored; an empty table gives no rows.
    """
    prints = staged(fingerprints(docs.where("doc_id is not null"), size), "fingerprints")
    firsts = staged(prints.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "distinct_prints")
    classes = components(fingerprint_links(firsts, errors))
    found = (firsts.join(classes, "doc_id", "left")
             .select("print", F.coalesce("class_id", "doc_id").alias("component_id")))
    return (prints.join(found, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and their classes over the ``documents`` table."""
    return fingerprint_classes(table(spark, folder, "documents"))
