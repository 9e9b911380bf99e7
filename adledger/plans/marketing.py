"""Marketing reports over a folder of tables: one job per report, each ``job(spark, folder)``.

Next to each job, a ``*_SQL`` constant states the same result in DuckDB SQL over views
named like the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.operators import audits, marketing
from adledger.plans.common import read, sql_pct, sql_round2


def _orders(spark, folder):
    return read(spark, folder, "orders_refunds")


def _traffic(spark, folder):
    return read(spark, folder, "ga4_traffic")


def _channels(spark, folder):
    return read(spark, folder, "channels")


# ---------------------------------------------------------------- countries

ORDERS_BY_COUNTRY_SQL = f"""
WITH c AS (SELECT order_site_country AS country, COUNT(order_id) AS orders
           FROM orders_refunds GROUP BY order_site_country),
     t AS (SELECT sum(orders) AS total FROM c)
SELECT country, CAST(orders AS BIGINT) AS orders, {sql_pct('orders', 'total')} AS share_percent
FROM c, t
"""


def orders_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows per country with each country's share of all order rows."""
    return marketing.orders_by_country(_orders(spark, folder))


TOP_COUNTRY_SQL = ORDERS_BY_COUNTRY_SQL + " ORDER BY orders DESC, country ASC NULLS LAST LIMIT 1"


def top_country(spark: SparkSession, folder: str) -> DataFrame:
    """The country with most order rows and its share."""
    return marketing.top_country(_orders(spark, folder))


# ---------------------------------------------------------------- refunds

_REFUND_COLUMNS = f"""
  CAST(COUNT(order_id) AS BIGINT) AS total_orders,
  CAST(COUNT(refund_date) AS BIGINT) AS refunded_orders,
  {sql_pct('COUNT(refund_date)', 'COUNT(order_id)')} AS refund_rate_per_orders,
  CAST(SUM(revenue_eur) AS DOUBLE) AS total_revenue,
  CAST(SUM(refunded_revenue_eur) AS DOUBLE) AS total_refunded_revenue,
  {sql_pct('SUM(refunded_revenue_eur)', 'SUM(revenue_eur)')} AS refund_rate_per_revenue"""

REFUND_SUMMARY_SQL = f"SELECT {_REFUND_COLUMNS} FROM orders_refunds"


def refund_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Overall refund rates by order count and by revenue."""
    return marketing.refund_summary(_orders(spark, folder))


REFUNDS_BY_COUNTRY_SQL = f"""
SELECT order_site_country AS country, {_REFUND_COLUMNS},
  {sql_round2('SUM(refunded_revenue_eur)', 'COUNT(refund_date)')} AS avg_revenue_per_refunded_order
FROM orders_refunds GROUP BY order_site_country
"""


def refunds_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Refund rates and mean refund per country."""
    return marketing.refunds_by_country(_orders(spark, folder))


MONTHLY_REFUND_TREND_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, {_REFUND_COLUMNS}
FROM orders_refunds GROUP BY 1
"""


def monthly_refund_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Refund rates per calendar month of ordering."""
    return marketing.monthly_refund_trend(_orders(spark, folder))


NET_ORDERS_SQL = "SELECT * FROM orders_refunds WHERE refund_date IS NULL"


def net_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows that were never refunded."""
    return marketing.filter_net_orders(_orders(spark, folder))


DAILY_COUNTRY_REVENUE_SQL = """
SELECT order_site_country AS country, CAST(order_date AS DATE) AS order_day,
  CAST(COUNT(order_id) AS BIGINT) AS orders, CAST(COUNT(refund_date) AS BIGINT) AS refunded_orders,
  CAST(COALESCE(SUM(revenue_eur), 0) AS DECIMAL(28,2)) AS gross_revenue,
  CAST(COALESCE(SUM(CASE WHEN refund_date IS NULL THEN revenue_eur END), 0) AS DECIMAL(28,2))
    AS net_revenue,
  CAST(COALESCE(SUM(refunded_revenue_eur), 0) AS DECIMAL(28,2)) AS refunded_revenue
FROM orders_refunds GROUP BY 1, 2
"""


def daily_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily gross, net and refunded revenue per country."""
    return marketing.daily_country_revenue(_orders(spark, folder))


AUDIT_REFUND_POLICY_SQL = """
SELECT order_site_country AS country,
  CAST(COUNT(refund_date) AS BIGINT) AS refunds,
  CAST(COUNT(*) FILTER (WHERE refund_date - CAST(order_date AS DATE) > 30) AS BIGINT) AS late_refunds,
  CAST(COUNT(*) FILTER (WHERE refund_date - CAST(order_date AS DATE) < 0) AS BIGINT) AS early_refunds,
  CAST(COUNT(*) FILTER (WHERE refund_date IS NOT NULL
       AND refunded_revenue_eur IS DISTINCT FROM revenue_eur) AS BIGINT) AS partial_refunds
FROM orders_refunds GROUP BY 1
"""


def audit_refund_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: refunds outside the 30-day window, before the order, and partial."""
    return marketing.audit_refund_policy(_orders(spark, folder), days=30)


REFUND_LAG_BY_COUNTRY_SQL = """
WITH l AS (SELECT order_site_country AS country, refund_date - CAST(order_date AS DATE) AS lag
           FROM orders_refunds WHERE refund_date IS NOT NULL)
SELECT country, CAST(COUNT(*) AS BIGINT) AS refunds,
  CAST(COUNT(*) FILTER (WHERE lag BETWEEN 0 AND 30) AS BIGINT) AS within_window,
  CAST(COUNT(*) FILTER (WHERE lag > 30) AS BIGINT) AS after_window,
  CAST(COUNT(*) FILTER (WHERE lag < 0) AS BIGINT) AS negative_lag,
  CAST(MIN(lag) AS INTEGER) AS min_lag,
  CAST(quantile_disc(lag, 0.5) AS INTEGER) AS median_lag,
  CAST(MAX(lag) AS INTEGER) AS max_lag
FROM l GROUP BY country
"""


def refund_lag_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of days from order to refund per country."""
    return marketing.refund_lag_by_country(_orders(spark, folder), days=30)


REPEATED_ORDER_IDS_SQL = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS order_rows,
  CAST(COUNT(DISTINCT (order_id, order_site_country, order_date, revenue_eur, refund_date,
                       refunded_revenue_eur, updated_at)) AS BIGINT) AS distinct_rows,
  CAST(COUNT(refund_date) AS BIGINT) AS refunded_rows,
  MIN(updated_at) AS first_updated_at, MAX(updated_at) AS last_updated_at
FROM orders_refunds WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
"""


def repeated_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids on more than one export row."""
    return marketing.repeated_order_ids(_orders(spark, folder))


# ---------------------------------------------------------------- channels

SESSION_CONVERSIONS_SQL = """
SELECT channel_id, CAST(COUNT(DISTINCT session_id) AS BIGINT) AS total_sessions,
  CAST(COUNT(DISTINCT CASE WHEN transaction_id IS NOT NULL THEN session_id END) AS BIGINT)
    AS conversions
FROM ga4_traffic GROUP BY channel_id
"""


def session_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and converting sessions per channel."""
    return marketing.session_conversions(_traffic(spark, folder))


_NET_PAIRS = """
SELECT g.channel_id, g.session_id, o.order_id, o.order_site_country, o.order_date, o.revenue_eur
FROM ga4_traffic g JOIN orders_refunds o ON g.transaction_id = o.order_id
WHERE o.refund_date IS NULL
"""

DAILY_NET_REVENUE_SQL = f"""
SELECT channel_id, CAST(order_date AS DATE) AS order_day,
  CAST(SUM(revenue_eur) AS DECIMAL(28,2)) AS revenue_per_day
FROM ({_NET_PAIRS}) p GROUP BY 1, 2
"""


def daily_net_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net attributed revenue per channel and order day."""
    return marketing.daily_net_revenue(_traffic(spark, folder), _orders(spark, folder))


CHANNEL_REVENUE_SQL = f"""
SELECT channel_id, {sql_round2('SUM(revenue_per_day)', 'COUNT(revenue_per_day)')} AS avg_daily_revenue,
  CAST(SUM(revenue_per_day) AS DOUBLE) AS total_revenue
FROM ({DAILY_NET_REVENUE_SQL}) d GROUP BY channel_id
"""


def channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily and total net revenue per channel."""
    return marketing.channel_revenue(
        marketing.daily_net_revenue(_traffic(spark, folder), _orders(spark, folder)))


_CHANNEL_BASE = f"""
SELECT c.channel_id, c.total_sessions, c.conversions,
  COALESCE(r.avg_daily_revenue, 0) AS d, COALESCE(r.total_revenue, 0) AS t
FROM ({SESSION_CONVERSIONS_SQL}) c LEFT JOIN ({CHANNEL_REVENUE_SQL}) r ON c.channel_id = r.channel_id
"""

CHANNEL_PERFORMANCE_SQL = f"""
SELECT channel_id, {sql_pct('conversions', 'total_sessions')} AS conversion_rate,
  CAST(d AS DOUBLE) AS avg_daily_revenue
FROM ({_CHANNEL_BASE}) b ORDER BY channel_id ASC NULLS FIRST
"""


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate and average daily net revenue per channel."""
    return marketing.channel_performance(_traffic(spark, folder), _orders(spark, folder))


_ROAS = sql_round2("d * 30", "s")

CHANNEL_EFFICIENCY_SQL = f"""
WITH b AS (SELECT b.*, ch.av_monthly_spend AS s
           FROM ({_CHANNEL_BASE}) b LEFT JOIN channels ch ON b.channel_id = ch.channel_id)
SELECT channel_id,
  {sql_pct('conversions', 'total_sessions')} AS conversion_rate_percent,
  CAST(d AS DOUBLE) AS avg_daily_revenue,
  CAST(d * 30 AS DOUBLE) AS avg_monthly_revenue,
  CAST(t AS DOUBLE) AS total_revenue,
  CAST(COALESCE(s, 0) AS DOUBLE) AS channel_cost,
  {sql_pct('t', 'SUM(t) OVER ()')} AS share_of_total_revenue_td,
  {sql_pct('d * 30', 'SUM(d * 30) OVER ()')} AS share_of_total_monthly_revenue,
  COALESCE({_ROAS}, 0) AS roas,
  CASE WHEN s = 0 AND d > 0 THEN 'Organic / unpaid success'
       WHEN s > 0 AND d = 0 THEN 'Unprofitable / wasted spend'
       WHEN s > 0 AND d > 0 THEN 'Active paid channel'
       ELSE 'Inactive channel' END AS performance_segment,
  CASE WHEN s = 0 THEN 'Undefined / No Spend'
       WHEN {_ROAS} >= 100 THEN 'Highly Efficient'
       WHEN {_ROAS} >= 20 THEN 'Efficient'
       WHEN {_ROAS} >= 1 THEN 'Moderate'
       ELSE 'Inefficient' END AS efficiency_classification
FROM b ORDER BY channel_id ASC NULLS FIRST
"""


def channel_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: conversion, run rate, cost, shares, ROAS and labels."""
    return marketing.channel_efficiency(_traffic(spark, folder), _orders(spark, folder),
                                        _channels(spark, folder))


_MONTHLY_ROAS = sql_round2("d * 30", "s")

MONTHLY_CHANNEL_EFFICIENCY_SQL = f"""
WITH hits AS (SELECT *, CAST(date_trunc('month', event_time) AS DATE) AS month FROM ga4_traffic),
conv AS (SELECT month, channel_id, COUNT(DISTINCT session_id) AS total_sessions,
                COUNT(DISTINCT CASE WHEN transaction_id IS NOT NULL THEN session_id END) AS conversions
         FROM hits GROUP BY month, channel_id),
daily AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, channel_id,
                 CAST(order_date AS DATE) AS order_day, SUM(revenue_eur) AS revenue_per_day
          FROM ({_NET_PAIRS}) p GROUP BY 1, 2, 3),
rev AS (SELECT month, channel_id,
               {sql_round2('SUM(revenue_per_day)', 'COUNT(revenue_per_day)')} AS avg_daily,
               SUM(revenue_per_day) AS total
        FROM daily GROUP BY month, channel_id),
b AS (SELECT c.month, c.channel_id, c.total_sessions, c.conversions,
             COALESCE(CAST(r.avg_daily AS DECIMAL(38,2)), 0) AS d, COALESCE(r.total, 0) AS t,
             ch.av_monthly_spend AS s
      FROM conv c
      LEFT JOIN rev r ON c.month = r.month AND c.channel_id = r.channel_id
      LEFT JOIN channels ch ON c.channel_id = ch.channel_id)
SELECT month, channel_id,
  {sql_pct('conversions', 'total_sessions')} AS conversion_rate_percent,
  CAST(d AS DOUBLE) AS avg_daily_revenue, CAST(d * 30 AS DOUBLE) AS avg_monthly_revenue,
  CAST(t AS DOUBLE) AS total_revenue, CAST(COALESCE(s, 0) AS DOUBLE) AS channel_cost,
  {sql_pct('t', 'SUM(t) OVER (PARTITION BY month)')} AS share_of_total_revenue_td,
  {sql_pct('d * 30', 'SUM(d * 30) OVER (PARTITION BY month)')} AS share_of_total_monthly_revenue,
  COALESCE({_MONTHLY_ROAS}, 0) AS roas,
  CASE WHEN s = 0 AND d > 0 THEN 'Organic / unpaid success'
       WHEN s > 0 AND d = 0 THEN 'Unprofitable / wasted spend'
       WHEN s > 0 AND d > 0 THEN 'Active paid channel'
       ELSE 'Inactive channel' END AS performance_segment,
  CASE WHEN s = 0 THEN 'Undefined / No Spend'
       WHEN {_MONTHLY_ROAS} >= 100 THEN 'Highly Efficient'
       WHEN {_MONTHLY_ROAS} >= 20 THEN 'Efficient'
       WHEN {_MONTHLY_ROAS} >= 1 THEN 'Moderate'
       ELSE 'Inefficient' END AS efficiency_classification
FROM b ORDER BY month, channel_id ASC NULLS FIRST
"""


def monthly_channel_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """The channel efficiency report for every calendar month."""
    return marketing.monthly_channel_efficiency(_traffic(spark, folder), _orders(spark, folder),
                                                _channels(spark, folder))


CHANNEL_ORDER_VALUE_SQL = f"""
WITH c AS ({SESSION_CONVERSIONS_SQL}),
p AS (SELECT channel_id, COUNT(*) AS n, SUM(revenue_eur) AS rev FROM ({_NET_PAIRS}) x GROUP BY 1)
SELECT c.channel_id, {sql_pct('c.conversions', 'c.total_sessions')} AS conversion_rate,
  CAST(COALESCE(p.n, 0) AS BIGINT) AS order_rows,
  CAST(COALESCE(p.rev, 0) AS DECIMAL(28,2)) AS net_revenue,
  {sql_round2('COALESCE(p.rev, 0)', 'COALESCE(p.n, 0)')} AS revenue_per_order
FROM c LEFT JOIN p ON c.channel_id IS NOT DISTINCT FROM p.channel_id
"""


def channel_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion rate beside net revenue per attributed order row, per channel."""
    return marketing.channel_order_value(_traffic(spark, folder), _orders(spark, folder))


CHANNEL_COUNTRY_REVENUE_SQL = f"""
SELECT channel_id, order_site_country AS country, CAST(COUNT(*) AS BIGINT) AS order_rows,
  CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(SUM(revenue_eur) AS DECIMAL(28,2)) AS net_revenue
FROM ({_NET_PAIRS}) p GROUP BY 1, 2
"""


def channel_country_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net attributed revenue per channel and shop country."""
    return marketing.channel_country_revenue(_traffic(spark, folder), _orders(spark, folder))


WEEKLY_CHANNEL_REPORT_SQL = f"""
WITH s AS (SELECT channel_id, CAST(date_trunc('week', event_time) AS DATE) AS week_start,
                  COUNT(DISTINCT session_id) AS sessions,
                  COUNT(DISTINCT CASE WHEN transaction_id IS NOT NULL THEN session_id END) AS conversions
           FROM ga4_traffic GROUP BY 1, 2),
r AS (SELECT channel_id, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
             SUM(revenue_eur) AS rev FROM ({_NET_PAIRS}) p GROUP BY 1, 2)
SELECT COALESCE(s.channel_id, r.channel_id) AS channel_id,
  COALESCE(s.week_start, r.week_start) AS week_start,
  CAST(COALESCE(s.sessions, 0) AS BIGINT) AS sessions,
  CAST(COALESCE(s.conversions, 0) AS BIGINT) AS conversions,
  CAST(COALESCE(r.rev, 0) AS DECIMAL(28,2)) AS net_revenue
FROM s FULL OUTER JOIN r
  ON s.channel_id IS NOT DISTINCT FROM r.channel_id AND s.week_start = r.week_start
"""


def weekly_channel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly sessions, conversions and net attributed revenue per channel."""
    return marketing.weekly_channel_report(_traffic(spark, folder), _orders(spark, folder))


ATTRIBUTED_ORDER_ROWS_SQL = """
SELECT g.channel_id, g.session_id, g.transaction_id, g.user_pseudo_id, g.event_time,
  o.order_site_country, o.order_date, o.revenue_eur, o.refund_date, o.refunded_revenue_eur,
  o.updated_at
FROM ga4_traffic g JOIN orders_refunds o ON g.transaction_id = o.order_id
"""


def attributed_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic rows joined to the orders they carry, refunded or not."""
    return marketing.attributed_order_rows(_traffic(spark, folder), _orders(spark, folder))


# ---------------------------------------------------------------- audits

AUDIT_USERS_VS_SESSIONS_SQL = """
SELECT channel_id, CAST(COUNT(DISTINCT user_pseudo_id) AS BIGINT) AS users,
  CAST(COUNT(DISTINCT session_id) AS BIGINT) AS sessions,
  COUNT(DISTINCT user_pseudo_id) > COUNT(DISTINCT session_id) AS users_exceed_sessions
FROM ga4_traffic GROUP BY channel_id
"""


def audit_users_vs_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: distinct users against distinct sessions."""
    return audits.audit_users_vs_sessions(_traffic(spark, folder))


AUDIT_WASTED_SPEND_SQL = """
SELECT c.channel_id, MAX(c.av_monthly_spend) AS monthly_spend,
  CAST((SELECT COUNT(*) FROM ga4_traffic g WHERE g.channel_id = c.channel_id) AS BIGINT)
    AS traffic_rows
FROM channels c WHERE c.channel_id IS NOT NULL
GROUP BY c.channel_id
HAVING bool_or(c.av_monthly_spend > 0)
  AND NOT EXISTS (SELECT 1 FROM ga4_traffic g WHERE g.channel_id = c.channel_id
                  AND g.session_id IS NOT NULL AND g.transaction_id IS NOT NULL)
"""


def audit_wasted_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Channels that spend but convert nothing, including channels without traffic."""
    return audits.audit_wasted_spend(_traffic(spark, folder), _channels(spark, folder))


ORPHAN_TRANSACTIONS_SQL = """
SELECT transaction_id, CAST(COUNT(*) AS BIGINT) AS traffic_rows,
  CAST(COUNT(DISTINCT session_id) AS BIGINT) AS sessions,
  CAST(COUNT(DISTINCT channel_id) AS BIGINT) AS channels, MIN(event_time) AS first_event_time
FROM ga4_traffic
WHERE transaction_id IS NOT NULL
  AND transaction_id NOT IN (SELECT order_id FROM orders_refunds WHERE order_id IS NOT NULL)
GROUP BY transaction_id
"""


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids in traffic matching no order row."""
    return audits.orphan_transactions(_traffic(spark, folder), _orders(spark, folder))


TRANSACTION_FANOUT_SQL = """
WITH t AS (SELECT transaction_id, COUNT(*) AS traffic_rows, COUNT(DISTINCT session_id) AS sessions,
                  COUNT(DISTINCT channel_id) AS channels
           FROM ga4_traffic WHERE transaction_id IS NOT NULL GROUP BY 1),
o AS (SELECT order_id, COUNT(*) AS order_rows, COUNT(*) FILTER (WHERE refund_date IS NULL) AS net_rows
      FROM orders_refunds WHERE order_id IS NOT NULL GROUP BY 1)
SELECT t.transaction_id, CAST(t.traffic_rows AS BIGINT) AS traffic_rows,
  CAST(o.order_rows AS BIGINT) AS order_rows, CAST(t.traffic_rows * o.order_rows AS BIGINT) AS pairs,
  CAST(t.traffic_rows * o.net_rows AS BIGINT) AS net_pairs,
  CAST(t.sessions AS BIGINT) AS sessions, CAST(t.channels AS BIGINT) AS channels
FROM t JOIN o ON t.transaction_id = o.order_id WHERE t.traffic_rows * o.order_rows > 1
"""


def transaction_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose revenue is multiplied by repeats in traffic or in the export."""
    return audits.transaction_fanout(_traffic(spark, folder), _orders(spark, folder))


UNATTRIBUTED_ORDERS_SQL = """
SELECT order_site_country AS country, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
  CAST(COUNT(*) AS BIGINT) AS order_rows, CAST(SUM(revenue_eur) AS DECIMAL(28,2)) AS gross_revenue
FROM orders_refunds o
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ga4_traffic g WHERE g.transaction_id = o.order_id)
GROUP BY 1
"""


def unattributed_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, orders no traffic row attributes to a channel."""
    return audits.unattributed_orders(_orders(spark, folder), _traffic(spark, folder))


MULTI_CHANNEL_SESSIONS_SQL = """
SELECT session_id, CAST(count(DISTINCT channel_id) AS BIGINT) AS channels,
  CAST(count(*) AS BIGINT) AS hits, bool_or(transaction_id IS NOT NULL) AS converted,
  min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM ga4_traffic WHERE session_id IS NOT NULL AND channel_id IS NOT NULL
GROUP BY session_id HAVING count(DISTINCT channel_id) > 1
"""


def multi_channel_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions seen on more than one channel (counted once by each channel's figures)."""
    return audits.multi_channel_sessions(_traffic(spark, folder))
