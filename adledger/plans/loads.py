"""Ingestion, merge and scheduled-run jobs over a folder of tables, each ``job(spark, folder)``.

Outputs go under the session's checkpoint folder, one fresh folder per run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adledger.operators import marketing, orders
from adledger.plans import marketing as reports_sql
from adledger.plans.common import read
from adledger.session import work_dir
from adledger.sources import loaders


LOAD_ORDERS_REFUNDS_SQL = """
SELECT DISTINCT *, CAST(order_date AS DATE) AS order_day FROM orders_refunds
WHERE order_id IS NOT NULL AND order_date IS NOT NULL
"""
LOAD_GA4_TRAFFIC_SQL = "SELECT *, CAST(event_time AS DATE) AS event_day FROM ga4_traffic"
LOAD_IMPRESSIONS_SQL = ("SELECT *, CAST(impression_date_time AS DATE) AS impression_day "
                        "FROM impressions")
LOAD_CHANNEL_COSTS_SQL = """
SELECT channel_id,
  CASE WHEN count(DISTINCT av_monthly_spend) = 1 THEN max(av_monthly_spend) END AS av_monthly_spend,
  CAST(count(*) AS BIGINT) AS source_rows,
  CAST(count(DISTINCT av_monthly_spend) AS BIGINT) AS distinct_spends,
  count(DISTINCT av_monthly_spend) = 1 AND max(av_monthly_spend) >= 0 AS valid
FROM channels WHERE channel_id IS NOT NULL GROUP BY channel_id
"""
MERGE_ORDER_REFUNDS_SQL = """
SELECT order_id, order_site_country, order_date, revenue_eur, refund_date,
       refunded_revenue_eur, updated_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC, refund_date IS NOT NULL DESC,
                 order_site_country DESC NULLS LAST, order_date DESC NULLS LAST,
                 revenue_eur DESC NULLS LAST, refund_date DESC NULLS LAST,
                 refunded_revenue_eur DESC NULLS LAST) AS rn
      FROM orders_refunds WHERE order_id IS NOT NULL) v
WHERE rn = 1
"""


def load_orders_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """The written day-partitioned order table (rejects and counts written beside it)."""
    result = loaders.load_orders_refunds(spark.read.parquet(_path(folder, "orders_refunds")),
                                         work_dir(spark, "load_orders_refunds"))
    return result["table"]


def load_ga4_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """The written day-partitioned hit table, every input row kept."""
    return loaders.load_ga4_traffic(spark.read.parquet(_path(folder, "ga4_traffic")),
                                    work_dir(spark, "load_ga4_traffic"))


def load_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """The written impression table partitioned by account and day."""
    return loaders.load_impressions(spark.read.parquet(_path(folder, "impressions")),
                                    work_dir(spark, "load_impressions"))


def load_channel_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Validation of the channel cost sheet: one row per channel id."""
    result = loaders.load_channel_costs(spark.read.parquet(_path(folder, "channels")),
                                        work_dir(spark, "load_channel_costs"))
    return result["validated"]


def merge_order_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every order after merging the export into an empty target."""
    out = work_dir(spark, "merge_order_refunds")
    return orders.merge_order_refunds(read(spark, folder, "orders_refunds"),
                                      os.path.join(out, "target"), os.path.join(out, "rejects"))


LOAD_RUN_COUNTS_SQL = f"""
SELECT load, CAST(n AS BIGINT) AS rows_read, CAST(w AS BIGINT) AS rows_written,
  CAST(r AS BIGINT) AS rows_rejected, CAST(n - w - r AS BIGINT) AS rows_merged
FROM (SELECT 'load_orders_refunds' AS load, count(*) AS n,
        (SELECT count(*) FROM ({LOAD_ORDERS_REFUNDS_SQL}) o) AS w,
        count(*) FILTER (order_id IS NULL OR order_date IS NULL) AS r FROM orders_refunds
  UNION ALL SELECT 'load_ga4_traffic', count(*), count(*), 0 FROM ga4_traffic
  UNION ALL SELECT 'load_impressions', count(*), count(*), 0 FROM impressions
  UNION ALL SELECT 'load_channel_costs', (SELECT count(*) FROM channels), count(*) FILTER (valid),
        (SELECT count(*) FROM channels) - coalesce(sum(source_rows) FILTER (valid), 0)
      FROM ({LOAD_CHANNEL_COSTS_SQL}) c) t
"""


def load_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders, traffic, impressions and channel costs, and what became of their rows."""
    out = work_dir(spark, "load_run")
    names = ("orders_refunds", "ga4_traffic", "impressions", "channels")
    return loaders.load_run({name: spark.read.parquet(_path(folder, name)) for name in names},
                            os.path.join(out, "tables"), os.path.join(out, "counts"), "1")


MARKETING_REPORT_RUN_SQL = f"""
SELECT 'top_country' AS report, CAST(count(*) AS BIGINT) AS rows
  FROM ({reports_sql.TOP_COUNTRY_SQL}) a
UNION ALL SELECT 'channel_performance', CAST(count(*) AS BIGINT)
  FROM ({reports_sql.CHANNEL_PERFORMANCE_SQL}) b
UNION ALL SELECT 'refund_summary', CAST(count(*) AS BIGINT) FROM ({reports_sql.REFUND_SUMMARY_SQL}) c
UNION ALL SELECT 'refunds_by_country', CAST(count(*) AS BIGINT)
  FROM ({reports_sql.REFUNDS_BY_COUNTRY_SQL}) d
UNION ALL SELECT 'channel_efficiency', CAST(count(*) AS BIGINT)
  FROM ({reports_sql.CHANNEL_EFFICIENCY_SQL}) e
"""

MARKETING_REPORTS = ("top_country", "channel_performance", "refund_summary",
                     "refunds_by_country", "channel_efficiency")


def marketing_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the five marketing statements over one reading of the inputs and write each.

    The three inputs are opened once; every report is planned over those same DataFrames,
    so all five see the same file listing. Each report goes to its own folder, written in
    order, so a failure leaves the reports already written untouched.
    """
    traffic = read(spark, folder, "ga4_traffic")
    order_rows = read(spark, folder, "orders_refunds")
    channels = read(spark, folder, "channels")
    built = {
        "top_country": marketing.top_country(order_rows),
        "channel_performance": marketing.channel_performance(traffic, order_rows),
        "refund_summary": marketing.refund_summary(order_rows),
        "refunds_by_country": marketing.refunds_by_country(order_rows),
        "channel_efficiency": marketing.channel_efficiency(traffic, order_rows, channels),
    }
    out = work_dir(spark, "marketing_report_run")
    counts = []
    for name in MARKETING_REPORTS:
        target = os.path.join(out, name)
        built[name].write.mode("errorifexists").parquet(target)
        counts.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "report string, rows long")


def _path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")
