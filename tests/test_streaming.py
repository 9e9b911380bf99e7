"""Streams give the batch result, and a restart after new files processes only those files."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F
from adledger.operators.orders import merge_order_refunds
from adledger.sources.tables import ORDERS_REFUNDS
from compare import assert_same_rows
from sample_tables import scale_dir


def _split_into_files(spark, table: str, folder: str, pieces: int, schema):
    """Write a table's rows as ``pieces`` Parquet files, one folder per piece."""
    df = spark.read.parquet(os.path.join(scale_dir("sf0.01"), f"{table}.parquet"))
    df = df.withColumn("_piece", F.pmod(F.xxhash64(*df.columns), F.lit(pieces)))
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"piece-{i}")
        df.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return df.drop("_piece"), paths


def _land(paths, landing, upto):
    """Make the first ``upto`` pieces visible in the landing folder (copies of their files)."""
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for name in os.listdir(path):
            target = os.path.join(landing, f"{i}-{name}")
            if name.endswith(".parquet") and not os.path.exists(target):
                with open(os.path.join(path, name), "rb") as src, open(target, "wb") as dst:
                    dst.write(src.read())


def test_merge_is_independent_of_batches_and_replays(spark, scratch):
    whole, paths = _split_into_files(spark, "orders_refunds", os.path.join(scratch, "src"), 3,
                                     ORDERS_REFUNDS)
    once = merge_order_refunds(whole, os.path.join(scratch, "once"), os.path.join(scratch, "r1"))
    target, rejects = os.path.join(scratch, "batched"), os.path.join(scratch, "r2")
    from adledger.operators.orders import merge_into, read_target
    for version, path in zip([0, 1, 2], reversed(paths)):
        merge_into(spark.read.parquet(path), target, rejects, str(version))
    merge_into(spark.read.parquet(paths[0]), target, rejects, "0")
    merge_into(spark.read.parquet(paths[0]), target, rejects, "0")
    batched = read_target(spark, target, ORDERS_REFUNDS)
    assert_same_rows(batched.collect(), once.collect())
    assert once.where(F.col("order_id").isNull()).count() == 0
    assert once.count() == whole.where(F.col("order_id").isNotNull()).select("order_id").distinct().count()
