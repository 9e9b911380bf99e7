"""Ingestion of the exports into partitioned tables, with schema checks and reject outputs.

Every loader reads with the declared schema (a mismatch fails before anything is written),
adds the partition day, and writes with Spark's partitioned Parquet writer after hashing
rows on the partition columns, so each partition folder is written by one task (one file)
and the folders are written in parallel; a partition value too large for one task is
spread over several. Rows that
cannot be used go to a reject table with a ``reason`` column instead of being dropped
silently.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adledger.sources.paths import exists
from adledger.sources.tables import CHANNELS, GA4_TRAFFIC, IMPRESSIONS, ORDERS_REFUNDS, check_schema


# Rows one writer task takes before a partition value is spread over several tasks.
ROWS_PER_WRITER = 2_000_000


def _writers(df: DataFrame, *cols: str, rows_per_writer: int = ROWS_PER_WRITER) -> DataFrame:
    """Hash rows on the partition columns into a fixed number of writer tasks.

    The explicit count keeps adaptive execution from coalescing a small input into a single
    task that would then write every partition folder one after another. A partition value
    holding more than ``rows_per_writer`` rows (one day of a very large account, say) is
    spread over ``ceil(rows / rows_per_writer)`` tasks, each writing its own file into the
    same folder, so no single task writes a hot value alone. The spread comes from one
    aggregation over the partition columns.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = (df.groupBy(*cols).agg(F.ceil(F.count("*") / F.lit(rows_per_writer)).alias("_spread"))
              .select(*[F.col(c).alias(f"_h_{c}") for c in cols], "_spread"))
    match = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_h_{c}")) for c in cols])
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.coalesce("_spread", F.lit(1)))
    return (df.join(groups, match, "left").withColumn("_salt", salt)
            .repartition(n, *cols, "_salt").select(*df.columns))


def _counted(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write ``rows`` and return how many were written, counted by the writing tasks themselves."""
    seen = Observation()
    write(rows.observe(seen, F.count(F.lit(1)).alias("rows")))
    return seen.get["rows"]


def _reason(conditions: list[tuple[F.Column, str]]) -> F.Column:
    result = F.lit(None).cast("string")
    for condition, text in reversed(conditions):
        result = F.when(condition, F.lit(text)).otherwise(result)
    return result


def load_orders_refunds(raw: DataFrame, out: str) -> dict:
    """Distinct usable order rows partitioned by ``order_day``; NULL id or date rejected."""
    orders = check_schema(raw, ORDERS_REFUNDS, "orders_refunds")
    reason = _reason([(F.col("order_id").isNull(), "order_id is NULL"),
                      (F.col("order_date").isNull(), "order_date is NULL")])
    tagged = orders.withColumn("reason", reason)
    rejected = tagged.where(F.col("reason").isNotNull())
    kept = (tagged.where(F.col("reason").isNull()).drop("reason").distinct()
            .withColumn("order_day", F.to_date("order_date")))
    table, rejects = os.path.join(out, "table"), os.path.join(out, "rejects")
    written = _counted(_writers(kept, "order_day"), lambda df: df.write.mode("errorifexists")
                       .partitionBy("order_day").parquet(table))
    refused = _counted(rejected, lambda df: df.write.mode("errorifexists").parquet(rejects))
    spark = raw.sparkSession
    counts = spark.createDataFrame([(raw.count(), written, refused)],
                                   "read long, written long, rejected long")
    counts.write.mode("errorifexists").parquet(os.path.join(out, "counts"))
    columns = [f.name for f in ORDERS_REFUNDS.fields] + ["order_day"]
    return {"table": spark.read.parquet(table).select(*columns), "rejects": rejects,
            "counts": counts}


def append_ga4_traffic(raw: DataFrame, table: str) -> int:
    """Append every hit, repeats and NULLs included, partitioned by ``event_day``; return how many."""
    traffic = (check_schema(raw, GA4_TRAFFIC, "ga4_traffic")
               .withColumn("event_day", F.to_date("event_time")))
    return _counted(_writers(traffic, "event_day"), lambda df: df.write.mode("append")
                    .partitionBy("event_day").parquet(table))


def load_ga4_traffic(raw: DataFrame, table: str) -> DataFrame:
    """The table of hits after appending ``raw`` to it."""
    append_ga4_traffic(raw, table)
    columns = [f.name for f in GA4_TRAFFIC.fields] + ["event_day"]
    return raw.sparkSession.read.parquet(table).select(*columns)


_STORED_IMPRESSIONS = T.StructType([*IMPRESSIONS.fields, T.StructField("impression_day", T.DateType())])


def append_impressions(raw: DataFrame, table: str) -> int:
    """Add impressions partitioned by account and day; return how many.

    Ids already loaded are not added again.

    The anti-join against the existing table is keyed by the partition columns as well, so
    dynamic partition pruning limits it to the partitions the new export touches.
    """
    spark = raw.sparkSession
    rows = (check_schema(raw, IMPRESSIONS, "impressions")
            .withColumn("impression_day", F.to_date("impression_date_time")))
    if exists(spark, table):
        loaded = spark.read.schema(_STORED_IMPRESSIONS).parquet(table).select(
            "account_id", "impression_day", "impression_id")
        rows = rows.join(loaded, ["account_id", "impression_day", "impression_id"], "left_anti")
    return _counted(_writers(rows, "account_id", "impression_day"), lambda df: df.write.mode("append")
                    .partitionBy("account_id", "impression_day").parquet(table))


def load_impressions(raw: DataFrame, table: str) -> DataFrame:
    """The table of impressions after adding ``raw`` to it."""
    append_impressions(raw, table)
    schema = _STORED_IMPRESSIONS
    return raw.sparkSession.read.schema(schema).parquet(table).select(*schema.names)


def validate_channel_costs(raw: DataFrame) -> DataFrame:
    """One row per channel id with its rows, distinct spends, agreed spend and validity."""
    channels = check_schema(raw, CHANNELS, "channels")
    per_channel = (channels.where(F.col("channel_id").isNotNull())
                   .groupBy("channel_id")
                   .agg(F.count("*").alias("source_rows"),
                        F.count_distinct("av_monthly_spend").alias("distinct_spends"),
                        F.max("av_monthly_spend").alias("_spend")))
    single = F.col("distinct_spends") == 1
    return per_channel.select(
        "channel_id", F.when(single, F.col("_spend")).alias("av_monthly_spend"),
        "source_rows", "distinct_spends",
        (single & (F.col("_spend") >= 0)).alias("valid"))


def load_channel_costs(raw: DataFrame, out: str) -> dict:
    """Write valid channel costs; invalid channels and NULL ids go to the reject output."""
    validated = validate_channel_costs(raw)
    null_ids = (check_schema(raw, CHANNELS, "channels").where(F.col("channel_id").isNull())
                .select("channel_id", "av_monthly_spend", F.lit("channel_id is NULL").alias("reason")))
    invalid = (validated.where(~F.col("valid"))
               .select("channel_id", "av_monthly_spend",
                       F.when(F.col("distinct_spends") == 0, "no spend")
                       .when(F.col("distinct_spends") > 1, "conflicting spends")
                       .otherwise("negative spend").alias("reason")))
    validated.where(F.col("valid")).select("channel_id", "av_monthly_spend") \
        .write.mode("errorifexists").parquet(os.path.join(out, "table"))
    invalid.unionByName(null_ids).write.mode("errorifexists").parquet(os.path.join(out, "rejects"))
    return {"validated": validated, "table": os.path.join(out, "table"),
            "rejects": os.path.join(out, "rejects")}


LOAD_COUNTS = "load string, rows_read long, rows_written long, rows_rejected long, rows_merged long"


def load_run(raw: dict[str, DataFrame], out: str, counts: str, run_id: str) -> DataFrame:
    """Load all four exports into new tables below ``out`` and store what became of their rows.

    One row per load: rows read, written, refused, and merged into an equal or agreeing row. The
    counts go to ``counts/run_id=...``, where those of earlier runs stay; a used ``run_id`` fails
    before anything is loaded.
    """
    spark = raw["orders_refunds"].sparkSession
    stored = os.path.join(counts, f"run_id={run_id}")
    if exists(spark, stored):
        raise FileExistsError(stored)
    read, written, refused = load_orders_refunds(
        raw["orders_refunds"], os.path.join(out, "orders_refunds"))["counts"].first()
    hits = append_ga4_traffic(raw["ga4_traffic"], os.path.join(out, "ga4_traffic"))
    impressions = append_impressions(raw["impressions"], os.path.join(out, "impressions"))
    channels = load_channel_costs(raw["channels"], os.path.join(out, "channels"))["validated"]
    valid, agreed = channels.where("valid").agg(F.count("*"), F.sum("source_rows")).first()
    rows = {"load_orders_refunds": (read, written, refused),
            "load_ga4_traffic": (raw["ga4_traffic"].count(), hits, 0),
            "load_impressions": (raw["impressions"].count(), impressions, 0),
            "load_channel_costs": ((costs := raw["channels"].count()), valid, costs - (agreed or 0))}
    table = spark.createDataFrame([(name, *n, n[0] - n[1] - n[2]) for name, n in rows.items()],
                                  LOAD_COUNTS)
    table.coalesce(1).write.mode("errorifexists").parquet(stored)
    return spark.read.schema(LOAD_COUNTS).parquet(stored)
