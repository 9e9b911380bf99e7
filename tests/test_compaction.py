"""Compaction keeps every row, leaves fewer files, and streams go on from where they were."""

from __future__ import annotations

import datetime as dt
import os
import threading
from adledger.sources.paths import data_files
from adledger.streaming.core import UpsertLog

KEYED = "key long, value string"


def log_with(spark, path, *batches):
    log = UpsertLog(path, ["key"])
    for i, rows in enumerate(batches):
        log.write_batch(spark.createDataFrame(rows, KEYED), i)
    return log


def test_log_reads_the_same_at_every_step(spark, scratch):
    log = log_with(spark, os.path.join(scratch, "log"), [(1, "a"), (None, "n")], [(1, "b"), (2, None)],
                   [(2, "c")])
    schema = spark.createDataFrame([], KEYED).schema
    rows = {(1, "b"), (2, "c"), (None, "n")}

    def held():
        found = [tuple(r) for r in log.current(spark, schema).collect()]
        assert len(found) == len(set(found))
        return set(found)

    files = data_files(spark, log.path)
    assert held() == rows
    log.compact(spark, schema)
    assert held() == rows
    assert log.remove_superseded(spark) == [] and held() == rows
    left = data_files(spark, log.path)
    assert left < files
    log.compact(spark, schema)
    assert data_files(spark, log.path) == left and held() == rows
    log.write_batch(spark.createDataFrame([(2, "c")], KEYED), 2)
    assert held() == rows
    log.write_batch(spark.createDataFrame([(1, "z"), (3, "new")], KEYED), 3)
    assert held() == {(1, "z"), (2, "c"), (3, "new"), (None, "n")}


def test_unfinished_compaction_is_not_read(spark, scratch):
    log = log_with(spark, os.path.join(scratch, "log"), [(1, "a")], [(1, "b")])
    schema = spark.createDataFrame([], KEYED).schema
    spark.createDataFrame([(1, "half")], KEYED).write.parquet(os.path.join(log.path, "upto=1"))
    os.remove(os.path.join(log.path, "upto=1", "_SUCCESS"))
    assert [tuple(r) for r in log.current(spark, schema).collect()] == [(1, "b")]


def test_folders_of_other_processes_stay(spark, scratch):
    log = UpsertLog(os.path.join(scratch, "log"), ["key"])
    schema = spark.createDataFrame([], KEYED).schema
    old = os.path.join(log.path, "batch_id=0")
    spark.createDataFrame([(1, "a")], KEYED).write.parquet(old)
    log.compact(spark, schema)
    assert log.remove_superseded(spark) == [old] and os.path.exists(old)
    assert [tuple(r) for r in log.current(spark, schema).collect()] == [(1, "a")]
