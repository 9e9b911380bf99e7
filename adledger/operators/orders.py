"""Latest-state order table: merge order versions so the newest export of each order wins.

The winner per ``order_id`` is the row with the greatest ``updated_at``; on a tie a row
with a refund date wins, and any remaining tie is broken by the other columns. Picking it
is a max over a struct, which is associative and commutative: merging the export in any
split into batches, in any order, or twice, gives the same table.

The target is bucketed by a hash of ``order_id`` and versioned: each merge writes only the
buckets it touches, into the next free ``v=<n>/bucket=<k>``, and readers take the newest
finished version of each bucket. A replayed batch is merged once more, which changes nothing.
Rows without an order id go to a reject table with a reason.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.operators.marketing import latest_order_versions
from adledger.sources.paths import data_files, exists, new_folder, remove_made, subfolders


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def _versions(spark: SparkSession, target: str) -> list[int]:
    return sorted(int(name[2:]) for name in subfolders(spark, target) if name.startswith("v="))


def _latest_bucket_versions(spark: SparkSession, target: str) -> dict[int, int]:
    newest: dict[int, int] = {}
    for version in _versions(spark, target):
        folder = os.path.join(target, f"v={version}")
        if not exists(spark, os.path.join(folder, "_SUCCESS")):
            continue
        for bucket_dir in subfolders(spark, folder):
            if bucket_dir.startswith("bucket="):
                bucket = int(bucket_dir[len("bucket="):])
                newest[bucket] = max(newest.get(bucket, -1), version)
    return newest


def read_target(spark: SparkSession, target: str, schema: T.StructType,
                only_buckets: set[int] | None = None) -> DataFrame:
    """The current table: the newest finished version of every bucket (only those listed)."""
    newest = _latest_bucket_versions(spark, target)
    paths = [os.path.join(target, f"v={v}", f"bucket={b}") for b, v in sorted(newest.items())
             if only_buckets is None or b in only_buckets]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def merge_into(batch: DataFrame, target: str, rejects: str, batch_name: str | None = None,
               buckets: int = 64) -> None:
    """Merge one batch of order rows into the bucketed, versioned target table.

    ``batch_name`` identifies the batch among all that go to ``rejects``, so that a replay
    replaces its rejected rows; without one the batch counts as new.
    """
    spark = batch.sparkSession
    version = max(_versions(spark, target), default=-1) + 1
    schema = T.StructType(list(batch.schema.fields))
    (batch.where(F.col("order_id").isNull())
     .withColumn("reason", F.lit("order_id is NULL"))
     .write.mode("overwrite").parquet(os.path.join(rejects, f"batch={batch_name or uuid.uuid4().hex}")))
    winners = latest_order_versions(batch).withColumn("bucket", _bucket(buckets)).persist()
    touched = {r["bucket"] for r in winners.select("bucket").distinct().collect()}
    if touched:
        current = read_target(spark, target, schema, touched)
        merged = latest_order_versions(current.unionByName(winners.drop("bucket")))
        (merged.withColumn("bucket", _bucket(buckets)).repartition("bucket")
         .write.mode("errorifexists").partitionBy("bucket")
         .parquet(new_folder(spark, os.path.join(target, f"v={version}"))))
    winners.unpersist()


def compact_target(spark: SparkSession, target: str, schema: T.StructType,
                   buckets: int = 64) -> None:
    """Write every bucket once more as one file of a new version, unless they stand so already.

    Readers switch to the new version when it is finished; merges go on after it.
    """
    newest = _latest_bucket_versions(spark, target)
    if newest and (len(set(newest.values())) > 1 or data_files(spark, target) > len(newest)):
        version = _versions(spark, target)[-1] + 1
        (read_target(spark, target, schema).withColumn("bucket", _bucket(buckets))
         .repartition("bucket").write.mode("errorifexists").partitionBy("bucket")
         .parquet(new_folder(spark, os.path.join(target, f"v={version}"))))


def remove_old_versions(spark: SparkSession, target: str) -> list[str]:
    """Remove versions in which no bucket is current; call it when no reader uses them.

    Only versions written by this process are removed. The others are returned.
    """
    used = set(_latest_bucket_versions(spark, target).values())
    old = [os.path.join(target, f"v={v}") for v in _versions(spark, target)
           if v not in used and v < max(used, default=0)]
    return [folder for folder in old if not remove_made(spark, folder)]


def merge_order_refunds(orders: DataFrame, target: str, rejects: str,
                        buckets: int = 64) -> DataFrame:
    """Merge a whole export into ``target``, new or not, and return the resulting table."""
    merge_into(orders, target, rejects, buckets=buckets)
    return read_target(orders.sparkSession, target, orders.schema)
