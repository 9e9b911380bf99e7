"""The corpus pipeline on a few invented documents with odd rows and clashing column names."""

from __future__ import annotations

from corpus_rows import ODD, documents, sentence

import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    base = sentence(1, 200)
    texts = [*ODD, base, base, base + " end", sentence(2, 80), "mail ann.lee@mail.example " + sentence(3, 50)]
    docs = documents(spark, texts).selectExpr("*", "'r' as replaced", "doc_id % 3 as row", "'b' as bucket")
    labels = spark.createDataFrame([(i, 0, int(i == 7)) for i in range(1, 13)], "doc_id long, quality int, toxic int")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, folder)
        assert after.columns == docs.columns, name
        kept = corpus_pipeline.staged(after, name)
    # Null, empty and blank texts are near copies; so are the three texts that begin alike.
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {1, *range(4, 10), 12, 13}
    before = {r.doc_id: r for r in docs.collect()}
    for row in kept.collect():
        assert row[5:] == before[row.doc_id][5:]
        if row.doc_id != 13:
            assert row.text == before[row.doc_id].text
        else:
            assert "ann.lee" not in row.text and row.n_chars == len(row.text)
    pieces = corpus_pipeline.STAGES[-1][1](spark, kept, folder).collect()
    assert {r.doc_id for r in pieces} == ids
    assert corpus_pipeline.STAGES[-1][1](spark, docs.limit(0), folder).count() == 0
