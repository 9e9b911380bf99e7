"""Collocations, reversed search and fingerprints against brute force on small tables."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import numpy as np
import xxhash
from corpus_rows import ODD, documents, sentence

from adledger.llm import collocations, fingerprints, reversed_search
from adledger.llm.collocations import passages, phrase_graph
from adledger.llm.fingerprints import fingerprint, fingerprint_classes, fingerprint_links, trie_classes
from adledger.llm.reversed_search import ranked_documents


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


# Collocations

def counted_phrases(texts):
    """Occurrences of every phrase of one to four words, counted one by one."""
    held = Counter()
    for text in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            held.update(" ".join(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    return held


def best_phrases(texts, least, covered=80):
    held = counted_phrases(texts)
    wanted = {p: a for p, a in held.items() if " " in p and a >= least}
    out = []
    for phrase, a in wanted.items():
        if any(f" {phrase} " in f" {other} " and other != phrase and 100 * f >= covered * a
               for other, f in wanted.items()):
            continue
        words = phrase.split(" ")
        cuts = [(held[" ".join(words[:k])], held[" ".join(words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.append((phrase, a, l, r, score))
    total = sum(n for p, n in held.items() if " " not in p)
    ranked = sorted(out, key=lambda x: (-x[4], -x[1], x[0].encode()))
    return [(i + 1, *row[:4], total, row[4]) for i, row in enumerate(ranked)]


PHRASES = [*ODD, "Tea, tea; TEA\ttea  tea tea. \x0bred\x01tea ÄRA ära", "of of of of of of of of"] + [
    sentence(i % 7, 40) + (". " if i % 2 else " ") + sentence(i, 5) + ", the Kind river Stone" for i in range(60)]


def test_collocations_equal_counting_every_phrase(spark):
    rows = collocations.collocations(documents(spark, PHRASES), least=5).orderBy("rank").collect()
    found = [(r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in rows]
    assert found == best_phrases(PHRASES, 5) and len(found) > 50


def test_collocations_flush_often_and_cut_slices(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 100)
    started = collocations._slices([t.encode() for t in PHRASES if t])
    assert max(map(len, started)) >= 70_000
    held = Counter()
    full = np.full(collocations.MAP_BITS // 8, 255, np.uint8)
    for data in collocations._slices([(t or "").encode() for t in PHRASES]):
        held.update(collocations._started(data, full) if data.split() else [])
    every = counted_phrases(PHRASES)
    assert sum(held.values()) == sum(n for p, n in every.items() if " " not in p)
    assert {p: n for p, n in held.items() if p.count(b" ") == 3} == {
        p.encode(): n for p, n in every.items() if p.count(" ") == 3}


def test_languages_are_apart_and_null_is_und(spark):
    rows = [(1, "red tea " * 3, None, 9), (2, "red tea", "en", 9), (3, None, "fr", 9), (None, "red tea", "en", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")
    found = {(r.lang, r.phrase, r.a, r.n) for r in collocations.collocations(docs, least=2).collect()}
    assert found == {("en", "red tea", 2, 4), ("und", "red tea", 3, 6),
                     ("und", "red tea red tea", 2, 6)}
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_passages_join_edges_without_branches(spark):
    text = "one two three four five six seven eight"
    docs = documents(spark, [f"{text} a{i}. x{i} {text}" for i in range(4)] + ["two three four nine"] * 4)
    found = {r.phrase: r.passage for r in passages(phrase_graph(docs, 4)[0]).collect()}
    words = text.split()
    assert found == {" ".join(words[i:i + 4]): " ".join(words[1:]) for i in range(1, 5)}


# Reversed search

def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text or ""))


def best_documents(docs, items, best=20):
    held = {i: Counter(split(t)) for i, t in docs if split(t)}
    count, total = len(held), sum(sum(c.values()) for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, terms in held.items():
            m = 75 + 25 * sum(terms.values()) * count // total
            score = sum(floor(1000 * log((2 * count + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * terms[t] // (1000 * terms[t] + 12 * m))
                        for t in split(text) if t in terms)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scores)[:best])]
    return sorted(out)


ITEMS = [(1, "River stones, river GARDEN 7up"), (2, None), (3, ""), (4, "nothing-alike zzz"), (5, "É é ß"),
         (6, sentence(3, 30)), (7, "a word x")]


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    texts = [*ODD, *(sentence(i % 40, 5 + i % 60) for i in range(150)), "7UP-river"]
    items = spark.createDataFrame(ITEMS * 2, "item_id long, text string").selectExpr("*", "1 score", "2 rank")
    want = best_documents([*enumerate(texts, 1)], ITEMS)
    docs = documents(spark, texts).repartition(5)
    assert sorted(map(tuple, ranked_documents(docs, items).collect())) == want
    monkeypatch.setattr(reversed_search, "ENTRIES", 50)
    assert sorted(map(tuple, ranked_documents(docs, items, index_bytes=200).collect())) == want


def test_search_of_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert ranked_documents(documents(spark, []), items).count() == 0
    assert ranked_documents(documents(spark, ["river"]), items.limit(0)).count() == 0


# Fingerprints

def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def linked_classes(prints, errors=4):
    """Smallest reachable identifier of each fingerprint, comparing all pairs."""
    least = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= errors and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_fingerprint_of_odd_texts():
    for text in [*ODD, "one two", "A b C d", "a b c d e", sentence(5), "tab\tand\x0bline\nend\x1cx"]:
        assert fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_fingerprint_classes_equal_all_pairs(spark):
    base = sentence(1, 300)
    texts = [*ODD, "", base, base.upper(), *(base + " " + sentence(i, 3) for i in range(60)),
             *(sentence(i, 80) for i in range(40))]
    want = linked_classes([(i, plain_fingerprint(t)) for i, t in enumerate(texts, 1)])
    rows = fingerprint_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == want and len(rows) == len(texts)
    assert all(int(r.fingerprint, 16) == plain_fingerprint(texts[r.doc_id - 1]) for r in rows)
    assert len(set(want.values())) < len(texts) - 40
    assert fingerprint_classes(documents(spark, [])).count() == 0


def test_trie_walk_links_crowds_and_strangers(spark):
    draw = np.random.default_rng(3)
    crowd = np.uint64(0x0123456789ABCDEF) ^ (draw.integers(0, 1 << 9, 300, np.uint64) << np.uint64(20))
    wide = draw.integers(0, 1 << 63, 200, np.uint64)
    near = wide[:60] ^ (np.uint64(1) << draw.integers(0, 63, 60).astype(np.uint64)) ^ np.uint64(7)
    values = np.unique(np.concatenate([crowd, wide, near]))
    want = linked_classes([*enumerate(values.tolist())])
    assert trie_classes(values, 0).tolist() == [want[i] for i in range(len(values))]
    rows = [(i, v if v < 1 << 63 else v - (1 << 64)) for i, v in enumerate(values.tolist())]
    prints = spark.createDataFrame(rows, "doc_id long, print long")
    for unit in (fingerprints.UNIT, 40):
        links = fingerprint_links(prints, unit=unit)
        found = fingerprints.components(links)
        classes = {i: i for i, _ in rows} | {r.doc_id: r.class_id for r in found.collect()}
        assert classes == want
