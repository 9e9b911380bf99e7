"""Erase people who ask for it from the stored impressions, under all cookies merged with theirs.

The table is kept in versions, ``v=<n>``; readers take the newest finished one. A run writes the rows that
stay as a new version, stores how many rows went, and removes the older versions. Finding the cookies of a
person reads all impressions, so requests are best gathered and erased together.
"""

from __future__ import annotations

import os
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators import identity as ident
from adledger.session import cut_lineage
from adledger.sources.paths import exists, new_folder, remove_made, subfolders

COOKIE = ["account_id", "cookie_id"]


def _finished(spark: SparkSession, table: str) -> list[int]:
    versions = sorted(int(name[2:]) for name in subfolders(spark, table) if name.startswith("v="))
    return [v for v in versions if exists(spark, os.path.join(table, f"v={v}", "_SUCCESS"))]


def store_impressions(impressions: DataFrame, table: str) -> None:
    """Store ``impressions`` as the table's next version."""
    spark = impressions.sparkSession
    version = max(_finished(spark, table), default=-1) + 1
    impressions.write.mode("overwrite").parquet(new_folder(spark, os.path.join(table, f"v={version}")))


def stored_impressions(spark: SparkSession, table: str) -> DataFrame:
    """The newest finished version."""
    return spark.read.parquet(os.path.join(table, f"v={_finished(spark, table)[-1]}"))


def cookies_of_people(impressions: DataFrame, requests: DataFrame, limit: int = 150) -> DataFrame:
    """Account and id of every cookie whose merged label is also that of a requested cookie there."""
    stages = ident.stitch_stages(impressions, impressions, limit=limit, stage=cut_lineage)
    labels = stages["label_map"].select(*COOKIE, "master_ind")
    cookies = cut_lineage(
        impressions.where("cookie_id is not null").select(*COOKIE).distinct().join(labels, COOKIE, "left")
        .select(*COOKIE, F.coalesce("master_ind", "cookie_id").alias("label")))
    people = cookies.join(requests, "cookie_id", "left_semi").select("account_id", "label").distinct()
    return cookies.join(people, ["account_id", "label"], "left_semi").select(*COOKIE)


def _finish(spark: SparkSession, table: str, runs: str) -> list[str]:
    """Store the count of each finished run that has none yet, then remove superseded versions."""
    finished = _finished(spark, table)
    for old, new in pairwise(finished):
        record = os.path.join(runs, f"run={new}")
        if not exists(spark, os.path.join(record, "_SUCCESS")):
            before, after = (spark.read.parquet(os.path.join(table, f"v={v}")).count() for v in (old, new))
            (spark.createDataFrame([(before - after, after)], "erased long, kept long").coalesce(1)
             .write.mode("overwrite").parquet(record))
    old = [os.path.join(table, f"v={v}") for v in finished[:-1]]
    return [folder for folder in old if not remove_made(spark, folder)]


def erase_visitors(spark: SparkSession, table: str, requests: DataFrame, runs: str,
                   limit: int = 150) -> list[str]:
    """Erase the people behind the ``cookie_id`` values of ``requests`` from the table.

    ``runs`` gets one row per run with the number of rows erased and kept, and no cookie ids. A run that
    stopped at any point can be repeated: what it had finished is completed first. Impressions without a
    cookie stay; unknown and repeated requests change nothing.

    Only versions that this process wrote are removed. Others still hold the erased rows: they are
    returned, and whoever owns the storage has to remove them.
    """
    _finish(spark, table, runs)
    impressions = stored_impressions(spark, table)
    erased = cookies_of_people(impressions, requests, limit).withColumn("_erased", F.lit(True))
    rows = ident.join_usable(impressions, erased, ident.SCOPE, "cookie_id", F.col("cookie_id").isNotNull())
    store_impressions(rows.where("_erased is null").select(*impressions.columns), table)
    return _finish(spark, table, runs)
