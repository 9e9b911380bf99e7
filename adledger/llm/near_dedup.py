"""Near-duplicate groups with order MinHash and banded alignment.

A document is the sequence of its five-word shingles, each labelled with its occurrence. Every
sketch takes the shingles with the smallest hashes under its own permutation and keeps them in
text order, so documents meet in a bucket only when they share rare shingles in the same order.
Members of crowded buckets are first linked cheaply: where they share one more sketch, and in blocks.
What a crowded bucket still holds apart is then joined on rare shingles, of which alike texts always
share one, so no alike pair is lost to the size of its bucket. Only pairs that no verified link connects
yet are compared; a comparison aligns the two shingle sequences inside the widest band that the
similarity allows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.components import components
from adledger.llm.storage import staged, table
from adledger.llm.texthash import chunks, mix, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 16
SAMPLED = 3
#: Documents that are compared with each other in one group.
LARGEST_GROUP = 256
#: Documents of a crowd that stand in all of its blocks.
GUIDES = 8
#: Cells in which shingles are counted to tell rare from frequent ones.
CELLS = 1 << 18
FULL = np.uint64(2**64 - 1)


def shingles(texts: list[str], size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and how many each text has.

    A text with fewer words is one shingle of all its words; a text without words has none.
    """
    words, counts = word_hashes(texts)
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    if not len(words):
        return words, kept
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    ends = np.repeat(np.cumsum(counts), counts)
    place = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for i in range(size):
        part = np.where(place + i < ends, padded[i:len(words) + i], np.uint64(0))
        total = mix(total + part + np.uint64(i))
    inner = place - np.repeat(np.cumsum(counts) - counts, counts)
    return total[inner < np.repeat(kept, counts)], kept


def _occurrences(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How many equal shingles stand before each one in its own text."""
    joint = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(joint, kind="stable")
    ranked = joint[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    out = np.empty(len(order), np.int64)
    out[order] = np.arange(len(order)) - first
    return out


def order_sketches(texts: list[str], sketches: int = SKETCHES,
                   sampled: int = SAMPLED) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``sketches`` bucket keys per text, and how many shingles each text has.

    Rows of texts without words are zero.
    """
    out = np.zeros((len(texts), sketches), np.uint64)
    hashes, counts = shingles(texts)
    if not len(hashes):
        return out, counts
    full = np.flatnonzero(counts)
    size = counts[full]
    begin = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(full)), size)
    labelled = mix(hashes + _occurrences(hashes, owner).astype(np.uint64) * np.uint64(0xA24BAED5))
    for k in range(sketches):
        rank = mix(labelled ^ mix(np.array([k + 1], np.uint64))[0])
        places = []
        for _ in range(sampled):
            least = np.minimum.reduceat(rank, begin)
            hit = np.flatnonzero(rank == np.repeat(least, size))
            one = np.full(len(full), len(rank))
            np.minimum.at(one, owner[hit], hit)
            places.append(one)
            rank[one] = FULL
        key = np.full(len(full), np.uint64(k))
        for place in np.sort(np.stack(places), axis=0):
            key = mix(key * np.uint64(3) + labelled[place])
        out[full, k] = key
    return out, counts


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles aligned in order, over all shingles of both texts; 0 when under ``least``.

    With ``m`` aligned of ``n`` in both, the similarity is m / (n - m). Reaching ``least`` bounds
    the unaligned shingles and with them how far aligned ones can be apart, so nothing outside
    that band is looked at. The longest common subsequence runs on bits of whole numbers.
    """
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return float(len(b) == 0)
    if len(a) < least * len(b):
        return 0.0
    same = a == b[:len(a)]
    head = len(a) if same.all() else int(np.argmin(same))
    tail_same = a[head:][::-1] == b[head:][::-1][:len(a) - head]
    tail = len(tail_same) if tail_same.all() else int(np.argmin(tail_same))
    total, found = len(a) + len(b), head + tail
    a, b = a[head:len(a) - tail].tolist(), b[head:len(b) - tail].tolist()
    need = least * total / (1 + least) - 1e-9
    if found + sum((Counter(a) & Counter(b)).values()) < need:
        return 0.0
    band = int(total - 2 * need) + 1
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << i
    everything, row = (1 << len(a)) - 1, (1 << len(a)) - 1
    for j, x in enumerate(b):
        match = where.get(x, 0)
        if match:
            match &= ((1 << (2 * band + 1)) - 1) << (j - band) if j > band else (
                1 << (j + band + 1)) - 1
            step = row & match
            row = ((row + step) | (row - step)) & everything
    found += len(a) - row.bit_count()
    return found / (total - found) if found >= need else 0.0


def _sketched(docs: DataFrame) -> DataFrame:
    """``doc_id, shingles, sketches`` of every text that has words."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for low, high in chunks(texts):
                keys, counts = order_sketches(texts[low:high])
                used = keys.any(axis=1)
                if used.any():
                    yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[low:high][used],
                                        "shingles": counts[used],
                                        "sketches": list(keys[used].view(np.int64))})

    return docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, shingles long, sketches array<long>")


def _by_size(rows: DataFrame, most: int, name: str) -> tuple[DataFrame, DataFrame]:
    """Members of buckets with two to ``most`` documents, and those of crowded ones."""
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1")
    counted = staged(rows.join(sizes, "bucket"), name)
    return counted.where(F.col("held") <= most), counted.where(F.col("held") > most)


def candidate_groups(sketched: DataFrame, most: int = LARGEST_GROUP
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``members`` of distinct groups that share a sketch, and ``bucket, doc_id`` of crowds and crowded buckets.

    Members of a bucket with more than ``most`` documents have to share one more sketch: the next one
    or the third one after it. Alike texts share about half of their sketches, so they still meet, while
    texts that have only a passage in common mostly part. What is crowded even then is a crowd. The last
    result holds every member of the crowded buckets, those that share no further sketch too.
    """
    def sketch(place: int):
        return F.col("sketches")[place % SKETCHES]

    each = F.array(*[F.struct(sketch(k).alias("bucket"),
                              F.array(*[F.xxhash64(sketch(k), sketch(k + step)) for step in (1, 3)])
                              .alias("finer")) for k in range(SKETCHES)])
    rows = sketched.select("doc_id", F.explode(each).alias("sketch")).select("doc_id", "sketch.*")
    small, large = _by_size(rows, most, "buckets")
    fine, crowds = _by_size(large.select("doc_id", F.explode("finer").alias("bucket")), most,
                            "crowded_buckets")
    groups = small.select("bucket", "doc_id").unionByName(fine.select("bucket", "doc_id"))
    return (groups.groupBy("bucket").agg(F.array_sort(F.collect_set("doc_id")).alias("members"))
            .where("size(members) > 1").select("members").distinct(),
            crowds.select("bucket", "doc_id", "held"), large.select("bucket", "doc_id"))


def crowd_blocks(crowds: DataFrame, most: int = LARGEST_GROUP) -> DataFrame:
    """``group, doc_id``: each crowd dealt into blocks of about ``most`` documents.

    A few guides of the crowd stand in every one of its blocks and tie them together. A document is in
    one block for each of its crowds, with other partners each time, so the work grows with the number of
    documents and not with the pairs among them. ``crowds`` has ``bucket, doc_id``; the size of each crowd
    is counted unless it stands in ``held``.
    """
    if "held" not in crowds.columns:
        crowds = crowds.join(crowds.groupBy("bucket").agg(F.count("*").alias("held")), "bucket")
    blocks = F.ceil(F.col("held") / F.lit(most - GUIDES)).cast("int")
    dealt = crowds.select("bucket", F.pmod(F.xxhash64("doc_id", "bucket"), blocks).cast("int").alias("block"),
                          "doc_id")
    guides = (crowds.groupBy("bucket", "held", F.pmod(F.xxhash64("doc_id"), F.lit(GUIDES)))
              .agg(F.min("doc_id").alias("doc_id"))
              .select("bucket", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "doc_id"))
    return (dealt.unionByName(guides).select(F.xxhash64("bucket", "block").alias("group"), "doc_id")
            .distinct())


def _labelled(texts: list[np.ndarray]) -> list[np.ndarray]:
    """The shingles of each text, repeated ones told apart by their occurrence."""
    sizes = np.array([len(x) for x in texts])
    every = np.concatenate(texts).astype(np.uint64)
    nth = _occurrences(every, np.repeat(np.arange(len(texts)), sizes)).astype(np.uint64)
    labelled = np.where(nth > 0, mix(every + nth * np.uint64(0xA24BAED5)), every).astype(np.uint32)
    return np.split(labelled, np.cumsum(sizes)[:-1])


def shared_shingles(texts: list[np.ndarray], width: int = 1 << 13) -> np.ndarray:
    """How many shingles each two texts have in common, repeated ones counted each time."""
    _, column, held = np.unique(np.concatenate(_labelled(texts)), return_inverse=True, return_counts=True)
    column = np.where(held > 1, np.cumsum(held > 1) - 1, -1)[column]
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in texts])
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    total = np.zeros((len(texts), len(texts)), np.float32)
    for low in range(0, int(column[-1]) + 1, width):
        first, last = np.searchsorted(column, [low, low + width])
        has = np.zeros((len(texts), min(width, int(column[-1]) + 1 - low)), np.float32)
        has[owner[first:last], column[first:last] - low] = 1
        total += has @ has.T
    return total


def group_links(ids: np.ndarray, texts: list[np.ndarray], least: float = SIMILARITY,
                classes: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Verified links that connect all alike documents of a group, no more than connect them.

    Only pairs with enough shingles in common can be alike; those with the largest share come first. A
    pair that earlier links connect already, or that is of one class in ``classes``, is not aligned.
    """
    sizes = np.array([len(x) for x in texts])
    share = shared_shingles(texts) / np.maximum(sizes[:, None] + sizes, 1)
    root = list(range(len(ids)))
    apart = np.triu(share >= least / (1 + least) - 1e-6, 1)
    if classes is not None:
        _, first, place = np.unique(classes, return_index=True, return_inverse=True)
        root = first[place].tolist()
        apart &= place[:, None] != place
    left, right = np.nonzero(apart)
    order = np.argsort(-share[left, right], kind="stable")

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    out = []
    for i, j in zip(left[order].tolist(), right[order].tolist()):
        a, b = find(i), find(j)
        if a != b and aligned_similarity(texts[i], texts[j], least) >= least:
            root[max(a, b)] = min(a, b)
            out.append((int(ids[i]), int(ids[j])))
    return out


def _cut(docs: DataFrame) -> DataFrame:
    """``doc_id, shingles``: the shingle hashes of each text in order, as bytes."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for low, high in chunks(texts):
                hashes, counts = shingles(texts[low:high])
                each = np.split(hashes.astype(np.uint32), np.cumsum(counts)[:-1])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[low:high],
                                    "shingles": [x.tobytes() for x in each]})

    return docs.mapInPandas(cut, "doc_id long, shingles binary")


def _verified(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``doc_id, centre`` of verified links within groups of ``group, doc_id, class_id``."""
    def link(group: pa.Table) -> pa.Table:
        texts = [np.frombuffer(x, np.uint32) for x in group.column("shingles").to_pylist()]
        found = group_links(group.column("doc_id").to_numpy(), texts, least,
                            group.column("class_id").to_numpy())
        return pa.table({"doc_id": pa.array([b for _, b in found], pa.int64()),
                         "centre": pa.array([a for a, _ in found], pa.int64())})

    return members.join(texts, "doc_id").groupBy("group").applyInArrow(
        link, "doc_id long, centre long").distinct()


def rare_shingles(shingles: np.ndarray, counts: np.ndarray, least: float = SIMILARITY) -> np.ndarray:
    """The rarest shingles of a text, as many as it takes to share one with every alike text.

    Alike texts have at least the share ``least`` of either one's shingles in common. With all shingles
    in one order, those common ones cannot all come after the first ``1 - least`` of each text.
    """
    order = np.lexsort((shingles, counts[shingles % CELLS]))
    return shingles[order[:len(shingles) - int(np.ceil(least * len(shingles) - 1e-9)) + 1]]


def _shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall into each of ``CELLS`` cells."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for x in batch["shingles"]:
                np.add.at(total, np.frombuffer(x, np.uint32) % CELLS, 1)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"cell": used, "held": total[used]})

    found = (texts.select("shingles").mapInPandas(count, "cell long, held long")
             .groupBy("cell").agg(F.sum("held").alias("held")).toPandas())
    out = np.zeros(CELLS, np.int64)
    out[found["cell"].to_numpy(np.int64)] = found["held"]
    return out


def _blocks(crowded: DataFrame, most: int = LARGEST_GROUP // 2) -> DataFrame:
    """``doc_id, class_id, block`` of ``bucket, doc_id, class_id``, with about ``most`` documents a block.

    Documents of one bucket stand together, and those of a large class apart from the others.
    """
    docs = crowded.groupBy("doc_id", "class_id").agg(F.min("bucket").alias("bucket"))
    sizes = docs.groupBy("bucket", "class_id").agg(F.count("*").alias("held"))
    side = F.when(F.col("held") >= most, F.col("class_id"))
    sizes = sizes.withColumn("side", F.xxhash64("bucket", side))
    blocks = sizes.groupBy("side").agg(F.ceil(F.sum("held") / F.lit(most)).alias("blocks"))
    return (docs.join(sizes.join(blocks, "side"), ["bucket", "class_id"])
            .select("doc_id", "class_id",
                    F.xxhash64("side", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).alias("block")))


def class_links(crowded: DataFrame, texts: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id, centre``: links that connect all alike documents of different classes.

    ``crowded`` has ``bucket, doc_id, class_id``. Documents are dealt into blocks, and two blocks are
    compared where they share a rare shingle, each time with only those documents that hold one. So a text
    is sent once for each block it may have a partner in, and not once for each partner.
    """
    held = staged(texts.join(_blocks(crowded).hint("merge"), "doc_id"), "apart_shingles")
    counts = _shingle_counts(held)

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                each = _labelled([np.frombuffer(x, np.uint32) for x in batch["shingles"]])
                rare = [np.unique(rare_shingles(x, counts, least), return_index=True) for x in each]
                yield batch[["doc_id", "class_id", "block"]].assign(
                    size=[len(x) for x in each], keys=[x.astype(np.int64) for x, _ in rare],
                    rests=[len(x) - place for x, (_, place) in zip(each, rare)])

    keys = staged(held.mapInPandas(pick, "doc_id long, class_id long, block long, size long, "
                                         "keys array<long>, rests array<long>")
                  .select("doc_id", "class_id", "block", "size",
                          F.explode(F.arrays_zip("keys", "rests")).alias("rare"))
                  .select("doc_id", "class_id", "block", "size", F.col("rare.keys").alias("key"),
                          F.col("rare.rests").alias("rest")), "rare_shingles")
    others = keys.groupBy("key", F.col("block").alias("other")).agg(
        F.min("class_id").alias("low"), F.max("class_id").alias("high"),
        F.min("size").alias("least_size"), F.max("rest").alias("most_rest"))
    # Two texts have nothing in common before the first rare shingle they share, so what is left of
    # either one from there on bounds how alike they are.
    members = (keys.join(others, "key").where("low <> class_id or high <> class_id")
               .where(F.least("rest", "most_rest")
                      >= least / (1 + least) * (F.col("size") + F.col("least_size")) - 1e-6)
               .select(F.xxhash64(F.least("block", "other"), F.greatest("block", "other")).alias("group"),
                       "doc_id", "class_id").distinct())
    return _verified(staged(members, "apart_blocks"), held.select("doc_id", "shingles"), least)


def _classed(members: DataFrame, links: DataFrame) -> DataFrame:
    """``bucket, doc_id`` with the class that the links put each document in."""
    return members.join(components(links), "doc_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id"))


def _links(sketched: DataFrame, docs: DataFrame, least: float) -> DataFrame:
    """``doc_id, centre`` of verified links between documents that share a sketch.

    Documents of crowds are compared in blocks first. All documents of crowded buckets that hold several
    classes even then go through ``class_links``, which misses none.
    """
    groups, crowds, crowded = candidate_groups(sketched)
    groups = staged(groups.withColumn("group", F.xxhash64("members")), "candidate_groups")
    crowds = staged(crowds, "crowds")
    members = staged(groups.select("group", F.explode("members").alias("doc_id"))
                     .unionByName(crowd_blocks(crowds)), "candidates")
    # How many texts are candidates grows with the corpus, so they are never broadcast.
    wanted = members.select("doc_id").unionByName(crowded.select("doc_id")).distinct().hint("merge")
    texts = staged(_cut(docs.select("doc_id", "text").join(wanted, "doc_id")
                        .dropDuplicates(["doc_id"])), "candidate_shingles")
    links = staged(_verified(members.withColumn("class_id", F.col("doc_id")), texts, least),
                   "group_links")
    if crowded.isEmpty():
        return links
    classed = staged(_classed(crowded, links), "crowded_classes")
    mixed = classed.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    apart = classed.join(mixed.where("low < high").select("bucket"), "bucket")
    return links.unionByName(class_links(apart, texts, least))


def near_duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id, kept``: one row per document.

    ``class_id`` is the smallest ``doc_id`` among documents connected by similarity of at least
    ``least``; that document is ``kept``. Texts equal up to case and white space are one text
    throughout, so copies add no comparisons. Null, empty and blank texts are alike and form one
    class. Rows that repeat a ``doc_id`` count as one document with one of their texts; rows
    without one are left out. Extra columns are ignored; an empty table gives no rows.
    """
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[\x00-\x20]+", " "))
    ids = staged(docs.where("doc_id is not null")
                 .select("doc_id", F.md5(plain.cast("binary")).alias("digest"))
                 .groupBy("doc_id").agg(F.min("digest").alias("digest")), "text_digests")
    firsts = ids.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = staged(ids.join(firsts, "digest").select("doc_id", "first_id"), "text_copies")

    sketched = staged(_sketched(docs.where("doc_id is not null").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))), "sketches")
    first = copies.where("doc_id = first_id").select("doc_id")
    links = staged(_links(sketched.join(first, "doc_id").dropDuplicates(["doc_id"]), docs, least),
                   "links")
    classes = components(links).select(F.col("doc_id").alias("first_id"), "class_id")
    class_id = F.coalesce("class_id", "first_id")
    return (copies.join(classes, "first_id", "left")
            .select("doc_id", class_id.alias("class_id"), (F.col("doc_id") == class_id).alias("kept")))


def without_near_copies(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, all columns as they are.

    Rows without a ``doc_id`` belong to no class and stay.
    """
    gone = near_duplicate_classes(docs.select("doc_id", "text"), least).where("not kept")
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    return rows.join(gone.select("doc_id"), "doc_id", "left_anti").select("row.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes over the ``documents`` table."""
    return near_duplicate_classes(table(spark, folder, "documents"))
