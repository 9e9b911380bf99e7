"""Packing, sharding, surrogates, neighbours and page texts on small tables."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import ODD, documents, sentence
from adledger.llm.packing import WordTokenizer, pack
from adledger.llm.sharding import shard_by_bytes
from adledger.llm.storage import staged
from adledger.llm.surrogates import pseudonymised, surrogate_table, with_surrogates
from adledger.llm.vantage import nearest

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_like_whole_texts():
    from tokenizers import Tokenizer
    encoder, words, draw = Tokenizer.from_file(TOKENIZER), WordTokenizer(TOKENIZER), np.random.default_rng(4)
    parts = ["it", "'s", "'S", "'", "\"'", "tart", "É", "e\u0301", "\u0301", "²", "½", "Ⅷ", "7", "٣", "_", "__",
             "...", " ", "\n", "\u00a0", "\u2009", "\x1c", "\x85", "ΑΣ", "σ", "İ", "ẞ", "中文", "\U0001f600", "DŽ", "ª"]
    texts = ["".join(draw.choice(parts, draw.integers(0, 12))) for _ in range(5000)]
    want = [np.array(encoder.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert words.encode(texts) == want


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer
    texts = [sentence(i, 300) for i in range(30)] + ODD
    encoder, windows, docs = Tokenizer.from_file(TOKENIZER), defaultdict(list), defaultdict(list)
    for r in pack(documents(spark, texts), TOKENIZER).collect():
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
        docs[r["doc_id"]].append(r)
    for i, text in enumerate(texts, 1):
        ids, at = encoder.encode(text or "", add_special_tokens=False).ids + [1], 0
        for r in sorted(docs[i], key=lambda r: r["start"]):
            part = np.array(ids[at:at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(part), len(ids))
            at += r["length"]
        assert at == len(ids)
    ends = []
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        ends.append(at)
    assert sorted(windows) == list(range(len(windows))) and sorted(ends)[1:] == [2048] * (len(ends) - 1)


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    texts = [sentence(i % 40, 20 + i % 7) for i in range(400)] + [None, "", None]
    rows = shard_by_bytes(documents(spark, texts), shards=4).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(1, len(texts) + 1))
    load, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"] - 1] or "").encode()) + 1
        load[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert max(load.values()) - min(load.values()) < 3 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


# Names, numbers and addresses below are made up for this test.
def test_surrogates_keep_format_identity_and_distinctness(spark):
    texts = ["Mr John Smith, a.b@mail.example.com, +1 (171) 555-2028, 4111 1111 1111 1111",
             "+1 171 555 2028 and A.B@mail.example.com and 4111111111111111", "Frau Meier, 10.0.0.1",
             "10.0.0.2 10.0.0.1", "plain 12, 3.14 and 2024-01-01", *ODD]
    found = with_surrogates(documents(spark, texts), "key").select("row.*", "replaced")
    rows = {r["doc_id"]: r for r in found.collect()}
    assert [rows[i]["replaced"] for i in range(1, 6)] == [4, 3, 2, 2, 0]
    one, two = rows[1]["text"].split(", "), rows[2]["text"].split(" and ")
    digits = [c for c in one[2] if c.isdigit()]
    assert digits == [c for c in two[0] if c.isdigit()] and one[2][2:4] == " ("
    assert one[1].upper() == two[1].upper() and one[3].replace(" ", "") == two[2]
    first, again = rows[4]["text"].split()
    assert first != again and rows[3]["text"].endswith(again)
    assert not any(x in rows[1]["text"] for x in ("John", "a.b@", "555-2028", "4111"))
    assert [rows[i]["text"] for i in range(5, 6 + len(ODD))] == texts[4:]


# The numbers and addresses are made up for this test.
def test_entities_side_by_side_are_told_apart(spark):
    phones = ["+1 (826) 555-4081", "+1 826 555 4081", "+49 171 555 2028"]
    texts = [*phones, *(x + " 190.137.223.204" for x in phones), "190.137.223.204",
             phones[0] + " 2024", phones[2] + " 4111 1111 1111 1111"]
    found = with_surrogates(documents(spark, texts), "key").select("row.*", "replaced")
    rows = found.orderBy("doc_id").collect()
    new = [r["text"] for r in rows]
    assert [r["replaced"] for r in rows] == [1, 1, 1, 2, 2, 2, 1, 1, 2]
    assert new[3:6] == [x + " " + new[6] for x in new[:3]]
    assert new[7] == new[0] + " 2024" and new[8].startswith(new[2] + " ")


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = [v.tolist() for v in draw.normal(size=(900, 8)) * draw.uniform(0.1, 3, (900, 1))]
    vectors[5:60] = [vectors[4]] * 55
    rows = list(enumerate(vectors)) + [(900, None), (901, [0.0] * 8), (902, [None] * 8),
                                       (903, [float("nan")] * 8), (None, vectors[1]), (904, vectors[0][:3])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest(table, table.where("vec_id % 20 = 0"), shard_rows=300, block_rows=20).collect():
        got[r["query_id"]].append((r["rank"], r["vec_id"]))
    whole = np.array(vectors)
    for query in range(0, 900, 20):
        scores = whole @ whole[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(900), -np.round(scores, 9)))[:20]
        assert [v for _, v in sorted(got[query])] == best.tolist()


def test_surrogates_end_where_a_spelling_leaves_few(spark):
    """Made-up mailboxes of one letter at one host, and more surnames than short ones can be drawn."""
    letters = "bcdfghjklmnpqrstvwxyz"
    texts = [f"write to {c}@mail.example now" for c in letters]
    got = [r.text for r in pseudonymised(documents(spark, texts), "key").collect()]
    boxes = {re.search(r"\S+@\S+", t)[0].lower() for t in got}
    assert len(boxes) == 21 and not boxes & {f"{c}@mail.example" for c in letters}
    names = spark.range(70_000).selectExpr("'name_m' as kind", "concat('name', id) as identity")
    drawn = surrogate_table(names, "key")
    assert drawn.count() == drawn.select("surrogate").distinct().count() == 70_000


def test_surrogates_keep_columns_with_clashing_names(spark):
    docs = documents(spark, ["call +1 (234) 567-8901", "nothing", None]).selectExpr(
        "*", "'mine' as replaced", "7 as row_key", "'b' as between", "1 as place", "'f' as found")
    got = pseudonymised(docs, "key")
    assert got.columns == docs.columns
    assert [r[5:] for r in got.orderBy("doc_id").collect()] == [r[5:] for r in docs.collect()]


ARTICLE = "<article>{}<p>Own text of the page.</p></article>"
