"""Helpers shared by the jobs: reading a folder of tables and reference-SQL snippets.

The reference SQL beside each job states in plain DuckDB what the job returns, over views
named like the tables. Ratios there use the same whole-number rounding as the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.sources.tables import scan_table


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return scan_table(spark, folder, name)


def largest_account(impressions: DataFrame) -> int:
    """The account with most impression rows (smallest id on a tie): a single scalar."""
    row = (impressions.groupBy("account_id").count()
           .orderBy(F.desc("count"), F.asc("account_id")).limit(1).collect())
    if not row:
        raise ValueError("impressions table is empty")
    return int(row[0]["account_id"])


def sql_round2(num: str, den: str) -> str:
    """DuckDB expression: num/den to two places, halves away from zero, exact.

    Both sides may carry up to two decimal places; NULL on a zero or NULL denominator.
    """
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * "
            f"((200 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / 100.0 END)")


def sql_pct(part: str, whole: str) -> str:
    """DuckDB expression: 100 × part / whole, rounded like :func:`sql_round2`."""
    return sql_round2(f"({part}) * 100", whole)
