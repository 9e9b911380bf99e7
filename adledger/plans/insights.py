"""Estimates, anomaly detection, forecasts and models over a folder of tables.

Each job is ``job(spark, folder)``. The approximate jobs trade exactness for bounded-size
sketches; the models are Spark ML pipelines whose output is a score for every entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.models import classifiers
from adledger.operators import estimates
from adledger.operators.marketing import daily_net_revenue
from adledger.plans.common import read


def approx_session_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated sessions and converting sessions per channel."""
    return estimates.approx_session_conversions(read(spark, folder, "ga4_traffic"))


def approx_distinct_users_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users and sessions per channel."""
    return estimates.approx_distinct_users_by_channel(read(spark, folder, "ga4_traffic"))


def approx_cookie_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct impression times per cookie."""
    return estimates.approx_cookie_activity(read(spark, folder, "impressions"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate order-value percentiles per country."""
    return estimates.approx_order_value_quantiles(read(spark, folder, "orders_refunds"))


def _daily(spark, folder):
    return daily_net_revenue(read(spark, folder, "ga4_traffic"),
                             read(spark, folder, "orders_refunds"))


def daily_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Channel-days whose net revenue departs sharply from the previous four weeks."""
    return estimates.daily_revenue_anomalies(_daily(spark, folder))


def channel_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's net attributed revenue per channel from the daily trend."""
    return estimates.channel_revenue_forecast(_daily(spark, folder))


def refund_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Refund probability of every order."""
    return classifiers.refund_risk_model(read(spark, folder, "orders_refunds"))


def conversion_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion probability of every session."""
    return classifiers.conversion_propensity_model(read(spark, folder, "ga4_traffic"))


def bot_cookie_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Bot or shared-device probability of every cookie, learnt from reviewed impressions."""
    return classifiers.bot_cookie_classifier(read(spark, folder, "impressions"),
                                             read(spark, folder, "labelled_impressions"))[0]


APPROX_ORDER_VALUE_QUANTILES_SQL = """
SELECT order_site_country AS country, CAST(count(*) AS BIGINT) AS n,
  CAST(quantile_disc(revenue_eur, 0.5) AS DOUBLE) AS p50,
  CAST(quantile_disc(revenue_eur, 0.9) AS DOUBLE) AS p90,
  CAST(quantile_disc(revenue_eur, 0.99) AS DOUBLE) AS p99
FROM orders_refunds WHERE revenue_eur IS NOT NULL GROUP BY 1
"""
