"""Row numbering that stays distributed when one group holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.session import cut_lineage


def skew_safe_row_number(df: DataFrame, group: list[str], order: list[Column],
                         name: str = "row_number", partitions: int | None = None,
                         stage=cut_lineage) -> DataFrame:
    """``row_number()`` over ``group`` ordered by ``order`` without gathering a group in a task.

    ``order`` must order the rows of a group totally. Rows are range-partitioned on
    (group, order), so a hot group spans several partitions in order. Each partition
    numbers its own rows of a group; the offset of a group in a partition is the number of
    its rows in earlier partitions, taken from a small table of per-partition counts.
    The range-partitioned rows are materialised with ``stage`` so both uses see the same
    partition boundaries, even after a recomputation.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stage(df.repartitionByRange(n, *[F.col(g) for g in group], *order)
                   .withColumn("_part", F.spark_partition_id()))
    local = Window.partitionBy("_part", *group).orderBy(*order)
    numbered = ranged.withColumn("_local", F.row_number().over(local))
    counts = ranged.groupBy("_part", *group).agg(F.count("*").alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_part", *group,
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = numbered.join(offsets, ["_part", *group], "inner")
    return (joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))
