"""Toxicity, languages and pieces: held-out accuracy, restored words and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
from corpus_rows import ODD, SCHEMA, documents, sentence

from adledger.llm.language_mixture import languages
from adledger.llm.piece_transducer import PieceTransducer, encoded
from adledger.llm.toxicity import Words, restore, surprise, toxicity, trigram_counts, without_toxic

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


# The insult below and its disguises are made up for these tests.
def test_disguised_words_are_restored(spark):
    docs = documents(spark, [sentence(i) + " grumbler" for i in range(40)])
    model = surprise(trigram_counts(docs))
    for disguise in ("gr0mbl3r".replace("0", "u"), "g.r.u.m.b.l.e.r", "grummmbler", "grumb1er"):
        assert restore(disguise, model).replace(" ", "") in ("grumbler", "grummbler")


# Made up for this test, as above.
def test_every_disguise_in_a_text_is_read(spark):
    docs = documents(spark, [sentence(i) + " grumbler idiot trash" for i in range(40)])
    words = Words(surprise(trigram_counts(docs)))
    for text, plain in [("1d107", "idiot"), ("!d1ot", "idiot"), ("+rash", "trash"), ("idio+", "idiot"),
                        ("i.d i o t", "idiot"), ("so i d\ni o t", "idiot"), ("id i o t", "idiot"),
                        ("g" + "." * 70 + "rumbler", "grumbler"), ("trash!", "trash")]:
        assert plain in {w for found in words.of(text) for w in found}, text
    assert words.of("455 $1,455 2024-01-05") == [("455",), ("$1,455",), ("2024-01-05",)]


def test_toxicity_on_held_out_documents(spark):
    bad = [i % 4 == 0 for i in range(240)]
    texts = [sentence(i) + (" grumbler " if b else " ") + sentence(i + 900)
             for i, b in enumerate(bad)]
    hidden = ["nice " + sentence(7) + " gr.u.m.b.l.e.r"]
    docs = documents(spark, texts + hidden + ODD)
    labels = spark.createDataFrame([(i + 1, int(b)) for i, b in enumerate(bad)] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in toxicity(docs, labels).collect()}
    assert len(got) == len(texts) + 1 + len(ODD)
    assert [got[i + 1]["predicted"] for i in range(240)] == [int(b) for b in bad]
    assert got[241]["predicted"] == 1 and all(got[i]["predicted"] == 0 for i in range(242, 250))
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == sum(not b for b in bad) + len(ODD)


def test_languages_and_mixtures(spark):
    draw = random.Random(4)
    words = {"xx": "kolo pato miru sela tona".split(), "yy": "schrift wacht zwerg brecht".split()}

    def text(lang, n=40):
        return " ".join(draw.choice(words[lang]) for _ in range(n))
    rows = [(i, text("xx" if i % 2 else "yy"), "xx" if i % 2 else "yy") for i in range(80)]
    rows += [(100, text("xx", 30) + " " + text("yy", 10), None), (101, None, "xx"), (102, "12 !", "xx")]
    got = {r["doc_id"]: r for r in languages(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows[:80])
    assert got[100]["mixture"]["xx"] == pytest.approx(0.75, abs=0.02)
    assert got[101]["lang_pred"] == got[102]["lang_pred"] == "und"


def test_pieces_equal_the_library_and_restore_texts(spark):
    from sentencepiece import SentencePieceProcessor
    library, own, draw = SentencePieceProcessor(model_file=MODEL), PieceTransducer(MODEL), random.Random(1)
    parts = ["a", "the", "ing", "  ", " ", "\n", "1", "==", "é", "ß", "中", "\U0001f600", "aaaa", "▁", "..."]
    for _ in range(2000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 14)))
        assert own.encode(text).tolist() == library.encode(text)
        assert own.decode(own.encode(text)) == library.decode(library.encode(text))
    rows = encoded(documents(spark, ODD), MODEL).collect()
    assert [r["ids"] for r in rows] == [library.encode(t or "") for t in ODD]
    assert all(r["restored"] for r in rows)


def test_unigram_models_take_the_cheapest_path(tmp_path):
    from sentencepiece import SentencePieceProcessor
    from sentencepiece.sentencepiece_model_pb2 import ModelProto
    model = ModelProto()
    model.trainer_spec.model_type = 1
    for piece, score, kind in [("<unk>", 0, 2), ("▁", -2, 1), ("a", -3, 1), ("b", -3.5, 1),
                               ("ab", -4, 1), ("▁a", -4.5, 1), ("ba", -6.7, 1), ("bab", -7.1, 1)]:
        model.pieces.add(piece=piece, score=score, type=kind)
    path = str(tmp_path / "made.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    library, own = SentencePieceProcessor(model_file=path), PieceTransducer(path)
    for text in ("ab", "abab", "bab a", "aabbab", "ba ba", "axb"):
        assert own.encode(text).tolist() == library.encode(text)


def test_long_separators_are_read_once():
    from time import perf_counter
    from adledger.llm.toxicity import _core
    begin = perf_counter()
    assert _core("a" + "-" * 100_000 + "b") == "a" + "-" * 100_000 + "b"
    assert _core("-" * 100_000) == "" and _core("--(word)--") == "word"
    assert perf_counter() - begin < 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity(docs, labels).count() == languages(docs).count() == 0
    assert encoded(docs, MODEL).count() == 0
