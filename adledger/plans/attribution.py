"""Jobs on products and on visits before a purchase, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.operators import attribution as ops
from adledger.plans.common import read, sql_pct
from adledger.plans.loads import MERGE_ORDER_REFUNDS_SQL

PRODUCT_REFUNDS_SQL = f"""
WITH latest AS ({MERGE_ORDER_REFUNDS_SQL}),
sold AS (
  SELECT regexp_replace(lower(category), '^\\s+|\\s+$', '', 'g') AS category,
         regexp_replace(lower(condition_grade), '^\\s+|\\s+$', '', 'g') AS condition_grade,
         o.order_id, o.refund_date, i.quantity * i.unit_price_eur AS value
  FROM order_items i JOIN latest o ON i.order_id = o.order_id),
counted AS (
  SELECT category, condition_grade, count(DISTINCT order_id) AS orders,
         count(DISTINCT CASE WHEN refund_date IS NOT NULL THEN order_id END) AS refunded_orders,
         sum(value) AS item_value,
         sum(CASE WHEN refund_date IS NULL THEN value END) AS net_item_value
  FROM sold GROUP BY 1, 2)
SELECT category, condition_grade, orders, refunded_orders,
       {sql_pct("refunded_orders", "orders")} AS refund_rate, item_value, net_item_value
FROM counted
"""


def product_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Sales value and refund rate by device category and condition."""
    return ops.product_refunds(read(spark, folder, "order_items"),
                               read(spark, folder, "orders_refunds"))


MULTI_TOUCH_REVENUE_SQL = f"""
WITH latest AS ({MERGE_ORDER_REFUNDS_SQL}),
purchases AS (
  SELECT transaction_id AS order_id, event_time AS bought, user_pseudo_id AS buyer
  FROM ga4_traffic WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id
                             ORDER BY event_time, user_pseudo_id NULLS LAST) = 1),
sold AS (
  SELECT order_id, coalesce(revenue_eur, 0) AS revenue, bought, buyer
  FROM latest JOIN purchases USING (order_id) WHERE refund_date IS NULL),
touches AS (
  SELECT DISTINCT s.order_id, t.session_id, t.channel_id
  FROM sold s JOIN ga4_traffic t ON t.user_pseudo_id = s.buyer
   AND t.event_time BETWEEN s.bought - INTERVAL 30 DAY AND s.bought
  WHERE t.session_id IS NOT NULL AND t.channel_id IS NOT NULL),
shares AS (
  SELECT s.order_id, t.channel_id,
         CAST(s.revenue AS DOUBLE) / count(*) OVER (PARTITION BY s.order_id) AS share
  FROM sold s LEFT JOIN touches t USING (order_id))
SELECT channel_id, count(DISTINCT order_id) AS orders, sum(share) AS revenue
FROM shares GROUP BY 1
"""


def multi_touch_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each order shared among the visits that led to it, by channel."""
    return ops.multi_touch_revenue(read(spark, folder, "ga4_traffic"),
                                   read(spark, folder, "orders_refunds"))
