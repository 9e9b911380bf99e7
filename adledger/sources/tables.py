"""Declared schemas of the input tables and scans that enforce them.

Every table is read through :func:`scan_table`, which checks the stored schema against the
declared one, so a changed export fails loudly instead of producing wrong numbers. Scans are
plain Parquet reads: filters and projections applied later reach the scan as pushed filters
and a pruned ``ReadSchema``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ORDERS_REFUNDS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_site_country", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("revenue_eur", T.DecimalType(18, 2)),
    T.StructField("refund_date", T.DateType()),
    T.StructField("refunded_revenue_eur", T.DecimalType(18, 2)),
    T.StructField("updated_at", T.TimestampNTZType()),
])

GA4_TRAFFIC = T.StructType([
    T.StructField("channel_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
])

CHANNELS = T.StructType([
    T.StructField("channel_id", T.LongType()),
    T.StructField("av_monthly_spend", T.DecimalType(18, 2)),
])

IMPRESSIONS = T.StructType([
    T.StructField("impression_id", T.LongType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("cookie_id", T.StringType()),
    T.StructField("custom_5", T.StringType()),
    T.StructField("custom_9", T.StringType()),
    T.StructField("client_ip_address", T.StringType()),
    T.StructField("browser_agent_string", T.StringType()),
    T.StructField("browser_language", T.StringType()),
    T.StructField("impression_date_time", T.TimestampNTZType()),
])

MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("received_time", T.TimestampNTZType()),
    T.StructField("subject", T.StringType()),
    T.StructField("sender", T.StringType()),
    T.StructField("attachments", T.ArrayType(T.StringType())),
])

REPORT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "orders_refunds": ORDERS_REFUNDS,
    "ga4_traffic": GA4_TRAFFIC,
    "channels": CHANNELS,
    "impressions": IMPRESSIONS,
    "messages": MESSAGES,
    "report_files": REPORT_FILES,
}


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Fail unless every declared column is present with its declared type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"{field.name} is {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[field.name for field in declared.fields])


def scan_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``, check its declared schema, optionally project.

    Tables without a declared schema are read as stored.
    """
    df = spark.read.parquet(table_path(folder, name))
    if name in SCHEMAS:
        df = check_schema(df, SCHEMAS[name], name)
    if columns is not None:
        df = df.select(*columns)
    return df
