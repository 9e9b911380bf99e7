"""Exact and near duplicates against brute force, with repeated, null and very long rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
from corpus_rows import ODD, SCHEMA, documents, sentence
from pyspark.sql import functions as F

from adledger.llm import near_dedup
from adledger.llm.exact_dedup import deduplicate, first_copies
from adledger.llm.near_dedup import (aligned_similarity, crowd_blocks, group_links,
                                     near_duplicate_classes, shared_shingles, shingles,
                                     without_near_copies)


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_groups_match_brute_force(spark):
    texts = ODD + [sentence(1), sentence(1).replace(" ", "\t\n"), sentence(2), sentence(1), None]
    got = {r["doc_id"]: r for r in deduplicate(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts, 1):
        same = [j for j, t in enumerate(texts, 1) if plain(t) == plain(text)]
        row = got[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (same[0], len(same), i == same[0])
        assert row["text_sha256"] == hashlib.sha256(plain(text).encode()).hexdigest()


def test_equal_digests_of_different_texts_stay_apart(spark):
    docs = documents(spark, ["one", "two", "one", "three"])
    got = deduplicate(docs, digest=lambda text: F.lit("same")).orderBy("doc_id").collect()
    assert [(r["keep_id"], r["group_size"]) for r in got] == [(1, 2), (2, 1), (1, 2), (4, 1)]


def test_first_copies_keep_columns_and_one_row(spark):
    docs = documents(spark, ["a b", "a  b", "c"])
    docs = docs.union(docs.where("doc_id = 1"))
    got = first_copies(docs)
    assert got.columns == docs.columns
    assert sorted(r["doc_id"] for r in got.collect()) == [1, 3]


def changed(text: str, places: list[int]) -> str:
    words = text.split()
    for i in places:
        words[i] = "changed"
    return " ".join(words)


def test_near_copies_are_found_and_others_left(spark):
    base = sentence(5, 200)
    texts = [base, changed(base, [20, 90]), changed(base, [150]), sentence(6, 200), base.upper(),
             *ODD]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert [got[i] for i in (1, 2, 3, 4, 5)] == [1, 1, 1, 4, 1]
    assert got[6] == got[7] == got[8] == 6 and len(got) == len(texts)
    assert sorted(r["doc_id"] for r in without_near_copies(docs).collect()) == sorted(
        {*got.values()})


def test_no_member_of_a_crowd_of_near_copies_is_left_out(spark):
    base = sentence(11, 400)
    texts = [" ".join(f"own{i}x{k}" for k in range(30)) + " " + base + f" end{i}" * (i % 9)
             for i in range(700)]
    got = near_duplicate_classes(documents(spark, texts + [sentence(12, 400)]))
    assert {r["class_id"] for r in got.collect()} == {1, 701}


def test_crowd_blocks_are_bounded_and_hold_everyone(spark):
    crowds = spark.range(3000).selectExpr("id % 2 as bucket", "id as doc_id")
    blocks = crowd_blocks(crowds).groupBy("group").agg(F.count("*").alias("held"),
                                                       F.collect_set("doc_id").alias("ids")).collect()
    assert max(b.held for b in blocks) < 340 and len(blocks) == 14
    assert {i for b in blocks for i in b.ids} == set(range(3000))


def test_crowd_of_chained_copies_equals_all_pairs(spark):
    """Each text is alike to its base only, or to a few others: all must end in the class of the base."""
    base = sentence(21, 300)
    texts = [changed(base, [(17 * i + 53 * k) % 300 for k in range(i % 6)]) for i in range(900)]
    docs = documents(spark, [*texts, *(sentence(100 + i, 120) for i in range(30))])
    rows = near_duplicate_classes(docs).collect()
    hashes, counts = shingles([base, *dict.fromkeys(texts)])
    each = np.split(hashes.astype(np.uint32), np.cumsum(counts)[:-1])
    far = {t for t, x in zip(dict.fromkeys(texts), each[1:]) if aligned_similarity(each[0], x) < 0.8}
    alone = [r.doc_id for r in rows if r.doc_id <= 900 and r.class_id != 1]
    assert len(far) < 500 and {texts[i - 1] for i in alone} <= far
    assert all(r.class_id == r.doc_id for r in rows if r.doc_id > 900)


def test_group_links_connect_what_all_pairs_connect():
    base = sentence(9, 120)
    texts = [changed(base, [(7 * i + k) % 120 for k in range(i % 4)]) for i in range(20)]
    hashes, counts = shingles(texts)
    each = np.split(hashes.astype(np.uint32), np.cumsum(counts)[:-1])

    def classes(pairs):
        root = list(range(len(texts)))
        for _ in texts:
            for a, b in pairs:
                root[a] = root[b] = min(root[a], root[b])
        return root

    every = [(a, b) for a in range(20) for b in range(a) if aligned_similarity(each[a], each[b]) >= 0.8]
    assert classes(group_links(np.arange(20), each)) == classes(every)


def test_texts_of_one_repeated_line_are_compared():
    line = sentence(3, 10) + " "
    words = (line * 200).split()
    for i in range(50, 2000, 100):
        words[i] = f"changed{i}"
    texts = [line * 200, " ".join(words)]
    hashes, counts = shingles(texts)
    each = np.split(hashes.astype(np.uint32), np.cumsum(counts)[:-1])
    assert aligned_similarity(*each) > 0.9
    assert group_links(np.arange(2), each) == [(0, 1)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert deduplicate(docs).count() == near_duplicate_classes(docs).count() == 0


def in_one_crowded_bucket(spark, pairs):
    """Pairs of alike texts that share a single sketch, which all other texts have as well."""
    texts = [t for i in range(pairs) for t in (sentence(i, 60), sentence(i, 60) + " more")]
    docs = documents(spark, texts)
    own = [F.xxhash64("doc_id", F.lit(k)) for k in range(1, near_dedup.SKETCHES)]
    return docs, docs.select("doc_id", F.lit(60).cast("long").alias("shingles"),
                             F.array(F.lit(7).cast("long"), *own).alias("sketches"))


def test_alike_texts_meet_in_a_crowded_bucket(spark):
    docs, sketched = in_one_crowded_bucket(spark, 200)
    links = near_dedup._links(sketched, docs, 0.8).collect()
    assert {tuple(sorted((r.doc_id, r.centre))) for r in links} == {(i, i + 1) for i in range(1, 400, 2)}


def test_rows_of_alike_texts_in_a_crowded_bucket_are_dropped(spark, monkeypatch):
    docs, sketched = in_one_crowded_bucket(spark, 150)
    monkeypatch.setattr(near_dedup, "_sketched", lambda docs: sketched)
    left = without_near_copies(docs).select("doc_id").collect()
    assert sorted(r.doc_id for r in left) == list(range(1, 300, 2))


def test_shared_shingles_equal_counting_each_pair():
    texts = [changed(sentence(4, 90), [i, 3 * i]) + (" again and again" * i) for i in range(12)] + ["alone"]
    hashes, counts = shingles(texts)
    each = np.split(hashes.astype(np.uint32), np.cumsum(counts)[:-1])
    got = shared_shingles(each, width=50)
    for i, a in enumerate(each):
        for j in range(i):
            assert got[i, j] == sum((Counter(a.tolist()) & Counter(each[j].tolist())).values())


def test_unlike_texts_around_one_passage_do_not_meet_in_pairs(spark, monkeypatch):
    """All share most of a passage, none is alike to another: the work must not grow with their pairs."""
    count, passage = 600, sentence(8, 120).split()
    texts = []
    for i in range(count):
        words = list(passage)
        for k in range(4):
            words[(7 * i + 29 * k) % 120] = f"own{i}x{k}"
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    own = [F.xxhash64("doc_id", F.lit(k)) for k in range(1, near_dedup.SKETCHES)]
    sketched = docs.select("doc_id", F.lit(116).cast("long").alias("shingles"),
                           F.array(F.lit(7).cast("long"), *own).alias("sketches"))
    held, write = {}, near_dedup.staged

    def counted(df, name):
        out = write(df, name)
        held[name] = out.count()
        return out

    monkeypatch.setattr(near_dedup, "staged", counted)
    assert near_dedup._links(sketched, docs, 0.8).count() == 0
    assert held["rare_shingles"] > 10 * count
    assert all(rows < 20 * count for name, rows in held.items() if name != "rare_shingles")
