"""Writers for cleaned reports.

Cleaned reports are written as one CSV per input file, each with its own header, from the
long-format cells: every record becomes one CSV line built with native expressions, the
lines of a file are brought into one task and ordered, and Spark's partitioned text writer
puts each file's lines in its own output folder. Output goes under
``<root>/source=<source>/run_id=<run_id>``; an existing run folder is never overwritten.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BOM = "﻿"


def csv_field(c: Column) -> Column:
    """A CSV field: quoted only when it holds a comma, quote or line break; NULL is empty."""
    needs_quotes = c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(c)


def csv_lines(cells: DataFrame, headers: DataFrame, keys: list[str], value: str = "clean_value",
              bom: bool = True) -> DataFrame:
    """One row per output line: ``keys``, ``line_number`` (0 is the header) and ``line``.

    ``cells`` has ``keys``, ``row_number``, ``column_index`` and ``value``; ``headers`` has
    ``keys`` and ``header`` (array of names). Each record's fields are gathered by
    (keys, row_number), which is bounded by the width of one record.
    """
    records = (cells.groupBy(*keys, "row_number")
               .agg(F.array_sort(F.collect_list(F.struct("column_index",
                                                         csv_field(F.col(value)).alias("f"))))
                    .alias("_fields"))
               .select(*keys, F.col("row_number").alias("line_number"),
                       F.array_join(F.transform("_fields", lambda s: s["f"]), ",").alias("line")))
    header_line = F.array_join(F.transform("header", csv_field), ",")
    if bom:
        header_line = F.concat(F.lit(BOM), header_line)
    head = headers.select(*keys, F.lit(0).cast("long").alias("line_number"),
                          header_line.alias("line"))
    return head.unionByName(records)


def run_folder(root: str, source: str, run_id: str) -> str:
    return os.path.join(root, f"source={source}", f"run_id={run_id}")


def sink_csv_files(lines: DataFrame, folder: str, keys: list[str]) -> None:
    """Write each key's lines, in order, as one text file under ``folder/<key>=<value>``.

    Fails if ``folder`` already exists, so an earlier run's output is never replaced. The
    explicit writer count keeps adaptive execution from merging all files into one task.
    """
    writers = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (lines.repartition(writers, *keys)
     .sortWithinPartitions(*keys, "line_number")
     .select(*keys, "line")
     .write.mode("errorifexists")
     .option("lineSep", "\n")
     .partitionBy(*keys)
     .text(folder))
