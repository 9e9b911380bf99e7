"""Bounded samples of labelled rows, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all of them where there are fewer).

    Which rows are taken depends on a hash of ``doc_id`` alone, so a repeated task takes the same.
    """
    held = rows.groupBy(label).agg(F.count("*").alias("held"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1 << 30)) / float(1 << 30)
    return (rows.join(F.broadcast(held), label)
            .where(draw * F.col("held") < per_label).drop("held"))
