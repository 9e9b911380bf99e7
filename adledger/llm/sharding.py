"""Shards of near-equal size, from sampled splitters.

Records are ordered by a key derived from their text, with a second key that tells copies apart,
so one text that fills a third of the table can still be cut. A sample weighted by size gives
splitters; ranges that turn out overfull are sampled again and subdivided. Exact totals per range
then place every record on the number line of all bytes, which is cut into equal shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adledger.llm.storage import staged, table

ORDER = ("key", "tie")


def _range_of(splitters: list[tuple[int, int]], low: int = 0) -> Column:
    """Index of the range that holds (key, tie), as a balanced tree of comparisons."""
    if not splitters:
        return F.lit(low)
    middle = len(splitters) // 2
    key, tie = splitters[middle]
    before = (F.col("key") < key) | ((F.col("key") == key) & (F.col("tie") < tie))
    return (F.when(before, _range_of(splitters[:middle], low))
            .otherwise(_range_of(splitters[middle + 1:], low + middle + 1)))


def _sample(rows: DataFrame, weight: Column, total: float, size: int) -> list[tuple]:
    """About ``size`` (at most twice that many expected) keys, each with its share of the weight.

    A record is drawn with probability proportional to its weight; heavier ones than the mean
    step are always in. The draw is a hash of the record, so a repeated task draws the same.
    """
    step = total / size
    draw = F.pmod(F.xxhash64("tie", "key", F.lit(size)), F.lit(1 << 30)) / float(1 << 30)
    drawn = (rows.withColumn("weight", weight).where(draw < F.col("weight") / step)
             .select(*ORDER, F.greatest("weight", F.lit(step)).alias("weight")))
    return sorted(tuple(r) for r in drawn.collect())


def _quantiles(sample: list[tuple], count: int) -> list[tuple[int, int]]:
    """Up to ``count - 1`` splitters that cut the sample into parts of equal weight."""
    total, running, cuts = sum(w for *_, w in sample), 0.0, []
    for key, tie, weight in sample:
        if running >= total * (len(cuts) + 1) / count:
            cuts.append((key, tie))
        running += weight
    return sorted(set(cuts))


def splitters_for(rows: DataFrame, ranges: int, per_range: int = 24,
                  rounds: int = 4) -> tuple[list[tuple[int, int]], list]:
    """Splitters of about ``ranges`` ranges, and each range's exact bytes and rows.

    ``rows`` has ``key, tie, size``. A record weighs half by its bytes and half by its count, so
    neither long texts nor crowds of tiny ones overfill a range. Ranges over twice the mean
    weight are sampled and divided again. What reaches the driver is bounded by ``ranges``.
    """
    totals = rows.agg(F.sum("size"), F.count("*")).first()
    if not totals[1]:
        return [], []
    weight = F.col("size") / float(totals[0]) + F.lit(1.0 / totals[1])
    splitters = _quantiles(_sample(rows, weight, 2.0, ranges * per_range), ranges)
    for turn in range(rounds):
        ranged = rows.withColumn("range", _range_of(splitters))
        loads = sorted(ranged.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.sum(weight).alias("load"))
            .collect())
        over = [r["range"] for r in loads if r["load"] > 4.0 / ranges and r["rows"] > 1]
        if not over or turn == rounds - 1:
            break
        heavy = sum(r["load"] for r in loads if r["range"] in over)
        parts = max(2, round(heavy * ranges))
        sample = _sample(ranged.where(F.col("range").isin(over)), weight, heavy, parts * per_range)
        added = _quantiles(sample, parts)
        if set(added) <= set(splitters):
            break
        splitters = sorted({*splitters, *added})
    return splitters, loads


def shard_by_bytes(docs: DataFrame, shards: int = 16, ranges: int = 256) -> DataFrame:
    """One row per record: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the UTF-8 length of the text plus one (null text: one). Shards hold equal bytes up
    to one record; equal texts stand together except where a shard's end cuts their group.
    ``slot`` counts from 0 in each shard without gaps. Repeated rows each get a slot of their own,
    null identifiers are placed like others, and extra columns are ignored. An empty table gives
    no rows.
    """
    raw = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    rows = staged(docs.select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"), F.xxhash64(raw).alias("key"),
        F.xxhash64("doc_id", F.monotonically_increasing_id()).alias("tie")), "shard_keys")
    splitters, loads = splitters_for(rows, ranges)
    offsets, before_bytes, before_rows = [(-1, 0, 0)], 0, 0
    for load in loads:
        offsets.append((load["range"], before_bytes, before_rows))
        before_bytes, before_rows = before_bytes + load["bytes"], before_rows + load["rows"]
    known = docs.sparkSession.createDataFrame(
        offsets, "range int, before_bytes long, before_rows long")

    inside = Window.partitionBy("range").orderBy(*ORDER)
    upto = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    middle = F.col("before_bytes") + upto - F.col("size") / 2
    placed = staged(
        rows.withColumn("range", _range_of(splitters)).join(F.broadcast(known), "range")
        .select("doc_id", "size", "text_crc32",
                F.least(F.lit(shards - 1), F.floor(middle * shards / max(before_bytes, 1)))
                .cast("int").alias("shard"),
                (F.col("before_rows") + F.row_number().over(inside)).alias("place")),
        "shard_places")
    first = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return (placed.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("place") - F.col("first_place")).cast("long").alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table in 16 shards of near-equal bytes."""
    return shard_by_bytes(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
