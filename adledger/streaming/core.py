"""Stream sources, sinks and a runner shared by the streaming jobs.

Sources are Parquet file streams over a landing folder: every new file is read once, and
the query checkpoint records which files are done, so a restarted query resumes where it
stopped. Aggregates are written in update mode to an *upsert log*: each micro-batch writes
the new values of the keys it changed into its own ``batch_id=N`` folder, overwriting that
folder if the batch is replayed after a failure, and readers take the newest value per key.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.sources.paths import exists, new_folder, remove_made, subfolders


def table_stream(spark: SparkSession, folder: str, schema: T.StructType,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only matching names)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def drop_folder_stream(spark: SparkSession, folder: str, file_glob: str | None = None
                       ) -> DataFrame:
    """Raw files arriving in a drop folder, as report-file rows (``binaryFile`` stream).

    Only files directly in ``folder`` are read; each is picked up once, tracked by the
    query checkpoint.
    """
    binary = ("path string, modificationTime timestamp, length bigint, content binary")
    reader = (spark.readStream.format("binaryFile").schema(binary)
              .option("recursiveFileLookup", "false"))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    raw = reader.load(folder)
    return raw.select("path", F.substring_index("path", "/", -1).alias("file_name"),
                      F.col("modificationTime").cast("timestamp_ntz").alias("modified_time"),
                      "length", "content")


class UpsertLog:
    """An updatable sink: per-batch change folders plus a newest-value-per-key read.

    Many small batches are compacted into a folder ``upto=N``, which holds the newest value of every
    key up to batch N. It counts from the moment its ``_SUCCESS`` marker is there; from then on
    readers take it and the batches after N, so they see a complete result at any time.
    """

    def __init__(self, path: str, keys: list[str]):
        self.path = path
        self.keys = keys

    def _folder(self, kind: str, number: int) -> str:
        return os.path.join(self.path, f"{kind}={number}")

    def _numbers(self, spark: SparkSession, kind: str) -> list[int]:
        """Finished folders of a kind, in order."""
        names = [n.partition("=") for n in subfolders(spark, self.path)]
        numbers = sorted(int(number) for name, _, number in names if name == kind)
        return [n for n in numbers if exists(spark, os.path.join(self._folder(kind, n), "_SUCCESS"))]

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        folder = new_folder(batch.sparkSession, self._folder("batch_id", batch_id))
        batch.write.mode("overwrite").parquet(folder)

    def last_batch(self, spark: SparkSession) -> int:
        """The newest finished batch, -1 before the first."""
        return max(self._numbers(spark, "batch_id") + self._numbers(spark, "upto"), default=-1)

    def changes(self, spark: SparkSession, schema: T.StructType, batch_id: int) -> DataFrame:
        """What one finished batch wrote."""
        return spark.read.schema(schema).parquet(self._folder("batch_id", batch_id))

    def current(self, spark: SparkSession, schema: T.StructType, last: int | None = None) -> DataFrame:
        """Newest value of every key (a partial-aggregated max over batch ids), up to batch ``last``."""
        def counted(kind: str) -> list[int]:
            return [n for n in self._numbers(spark, kind) if last is None or n <= last]

        base = counted("upto")[-1:]
        after = [n for n in counted("batch_id") if not base or n > base[0]]
        parts = [spark.read.schema(schema).parquet(self._folder("upto", n))
                 .withColumn("batch_id", F.lit(n).cast("long")) for n in base]
        if after:
            with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
            parts.append(spark.read.schema(with_batch).option("basePath", self.path)
                         .parquet(*[self._folder("batch_id", n) for n in after]))
        if not parts:
            return spark.createDataFrame([], schema)
        values = [name for name in schema.names if name not in self.keys]
        newest = reduce(DataFrame.unionByName, parts).groupBy(*self.keys).agg(
            F.max(F.struct("batch_id", *values)).alias("_newest"))
        return newest.select(*self.keys, *[F.col(f"_newest.{v}").alias(v) for v in values])

    def compact(self, spark: SparkSession, schema: T.StructType, last: int | None = None) -> None:
        """Write the newest values up to the last finished batch as one folder, and switch to it.

        ``last`` names an earlier batch to stop at.

        Batches that a running stream adds meanwhile, or writes again after a failure, stay right:
        later ones are read beside the new folder, earlier ones hold the values it already has.
        """
        batches, base = self._numbers(spark, "batch_id"), self._numbers(spark, "upto")
        batches = [n for n in batches if last is None or n <= last]
        if batches and (not base or batches[-1] > base[-1]):
            folder = new_folder(spark, self._folder("upto", batches[-1]))
            self.current(spark, schema, batches[-1]).write.mode("overwrite").parquet(folder)

    def remove_superseded(self, spark: SparkSession) -> list[str]:
        """Remove folders that the compacted one replaces; call it when no reader uses them.

        Only folders written by this process are removed. The others are returned.
        """
        base = self._numbers(spark, "upto")
        old = [self._folder("upto", n) for n in base[:-1]]
        old += [self._folder("batch_id", n) for n in self._numbers(spark, "batch_id")
                if base and n <= base[-1]]
        return [folder for folder in old if not remove_made(spark, folder)]


def run_until_caught_up(df: DataFrame, checkpoint: str, mode: str = "update",
                        batch_writer: Callable[[DataFrame, int], None] | None = None,
                        path: str | None = None, name: str | None = None) -> None:
    """Process everything available now, then stop; the checkpoint allows a later resume."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if batch_writer is not None:
        writer = writer.foreachBatch(batch_writer)
    else:
        writer = writer.format("parquet").option("path", path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def at_once(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs side by side and return their results in order.

    Small batches leave most of a cluster idle between their short tasks, which other jobs can use.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(job))
                                             for job in jobs]]
