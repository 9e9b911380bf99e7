"""A training corpus from raw documents: no toxic texts, no copies, no personal data, packed.

Each stage takes the session, the documents that the stage before kept and the folder of tables,
and returns a DataFrame that is written and read again before the next stage. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.llm.exact_dedup import first_copies
from adledger.llm.near_dedup import without_near_copies
from adledger.llm.packing import pack
from adledger.llm.storage import staged, table
from adledger.llm.surrogates import secret_key, with_surrogates
from adledger.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score lets pass."""
    return without_toxic(docs, table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_copies(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and ``n_chars`` to match."""
    changed = with_surrogates(docs, secret_key())
    length = F.when(F.col("replaced") > 0, F.char_length("row.text")).otherwise(F.col("row.n_chars"))
    return changed.select(F.col("row").withField("n_chars", length.cast("long")).alias("row")).select("row.*")


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in windows of 2,048 tokens that mirror the mix of sources."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", replace_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table.

    Null and empty texts are copies of each other, so one of them stays. Other columns pass through
    unchanged, whatever their names; an empty table gives no pieces.
    """
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
