"""Partitioned writers: a hot partition value is spread over tasks, nothing is lost."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from adledger.sources import loaders


def test_hot_partition_value_spreads_over_writer_tasks(spark, scratch):
    # Made-up rows: day 1 holds 70% of them, the other days a few hundred each.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") < 3500, 1).otherwise(F.col("id") % 7 + 2).alias("day"), "id")
    spread = loaders._writers(df, "day", rows_per_writer=1000)
    tasks = (spread.withColumn("task", F.spark_partition_id())
             .groupBy("day").agg(F.count_distinct("task").alias("tasks")).collect())
    by_day = {r.day: r.tasks for r in tasks}
    assert by_day[1] >= 2
    assert all(n == 1 for day, n in by_day.items() if day != 1)
    assert sorted(r.id for r in spread.select("id").collect()) == list(range(5000))
    out = os.path.join(scratch, "table")
    spread.write.partitionBy("day").parquet(out)
    back = spark.read.parquet(out)
    assert back.count() == 5000
    assert back.groupBy("day").count().where(F.col("day") == 1).first()["count"] == 3500


def test_small_input_keeps_one_writer_per_value(spark):
    df = spark.range(0, 100).select((F.col("id") % 5).alias("day"), "id")
    spread = loaders._writers(df, "day")
    tasks = (spread.withColumn("task", F.spark_partition_id())
             .groupBy("day").agg(F.count_distinct("task").alias("tasks")).collect())
    assert {r.tasks for r in tasks} == {1}
    assert spread.count() == 100
