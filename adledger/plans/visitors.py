"""Jobs on what visitors do over time, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adledger.operators import visitors as ops
from adledger.plans.common import read, sql_pct
from adledger.plans.identity import STITCH_ALL_ACCOUNTS_SQL, stitched_impressions
from adledger.plans.loads import MERGE_ORDER_REFUNDS_SQL

RESERVE_DAY = "2024-06-01"
RETURN_DAYS = 30

NEW_AND_RETURNING_VISITORS_SQL = f"""
WITH latest AS ({MERGE_ORDER_REFUNDS_SQL}),
hits AS (SELECT * FROM ga4_traffic WHERE session_id IS NOT NULL),
starts AS (SELECT session_id, min(event_time) AS start, count(user_pseudo_id) AS users
           FROM hits GROUP BY 1),
back AS (SELECT DISTINCT s.session_id
         FROM starts s JOIN hits h USING (session_id) JOIN hits o ON o.user_pseudo_id = h.user_pseudo_id
         WHERE o.session_id <> s.session_id AND o.event_time < s.start),
tagged AS (
  SELECT h.*, CASE WHEN users = 0 THEN 'unknown' WHEN b.session_id IS NULL THEN 'new'
                   ELSE 'returning' END AS visitor
  FROM hits h JOIN starts USING (session_id) LEFT JOIN back b USING (session_id)),
bought AS (
  SELECT channel_id, visitor, sum(coalesce(revenue_eur, 0)) AS revenue
  FROM (SELECT DISTINCT channel_id, visitor, transaction_id FROM tagged) t
  JOIN latest ON order_id = transaction_id WHERE refund_date IS NULL GROUP BY 1, 2)
SELECT t.channel_id, t.visitor, count(DISTINCT session_id) AS sessions,
  count(DISTINCT CASE WHEN transaction_id IS NOT NULL THEN session_id END) AS conversions,
  CAST(coalesce(any_value(revenue), 0) AS DECIMAL(28,2)) AS net_revenue
FROM tagged t LEFT JOIN bought b
  ON b.channel_id IS NOT DISTINCT FROM t.channel_id AND b.visitor = t.visitor
GROUP BY 1, 2
"""


def new_and_returning_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion and net revenue of new and returning visitors per channel."""
    return ops.new_and_returning_visitors(read(spark, folder, "ga4_traffic"),
                                          read(spark, folder, "orders_refunds"))


CHANNEL_FUNNEL_SQL = """
WITH e AS (SELECT session_id, event_time,
                  regexp_replace(lower(event_name), '^\\s+|\\s+$', '', 'g') AS action FROM site_events),
sessions AS (SELECT DISTINCT channel_id, session_id FROM ga4_traffic WHERE session_id IS NOT NULL),
v AS (SELECT session_id, min(event_time) AS at FROM e WHERE action = 'view_item' GROUP BY 1),
c AS (SELECT session_id, min(event_time) AS at FROM e JOIN v USING (session_id)
      WHERE action = 'add_to_cart' AND event_time >= v.at GROUP BY 1),
p AS (SELECT DISTINCT session_id FROM ga4_traffic WHERE transaction_id IS NOT NULL),
b AS (SELECT DISTINCT session_id FROM ga4_traffic JOIN c USING (session_id)
      WHERE transaction_id IS NOT NULL AND event_time >= c.at)
SELECT channel_id, count(*) AS sessions,
  count(*) FILTER (WHERE session_id IN (SELECT session_id FROM v)) AS viewed,
  count(*) FILTER (WHERE session_id IN (SELECT session_id FROM c)) AS carted,
  count(*) FILTER (WHERE session_id IN (SELECT session_id FROM b)) AS bought,
  count(*) FILTER (WHERE session_id IN (SELECT session_id FROM p WHERE session_id IS NOT NULL)
                   AND session_id NOT IN (SELECT session_id FROM b)) AS bought_otherwise
FROM sessions GROUP BY 1
"""


def channel_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Where sessions drop out between product view, cart and purchase, per channel."""
    return ops.channel_funnel(read(spark, folder, "ga4_traffic"), read(spark, folder, "site_events"))


VISITOR_PROGRESS_SQL = f"""
WITH people AS (
  SELECT account_id, cookie_id, impression_date_time AS seen,
         regexp_replace(lower(custom_5), '^\\s+|\\s+$', '', 'g') AS category
  FROM ({STITCH_ALL_ACCOUNTS_SQL}) s),
firsts AS (
  SELECT account_id, cookie_id, min(seen) FILTER (WHERE category = 'visitor') AS came,
         min(seen) FILTER (WHERE category NOT IN ('visitor', '')) AS known
  FROM people WHERE cookie_id IS NOT NULL GROUP BY 1, 2),
visitors AS (
  SELECT account_id, count(*) AS visitors, count(known) AS became_known,
         quantile_disc(CAST(known AS DATE) - CAST(came AS DATE), 0.5) FILTER (WHERE known IS NOT NULL)
           AS median_days
  FROM firsts WHERE came IS NOT NULL AND (known IS NULL OR known > came) GROUP BY 1)
SELECT account_id, coalesce(visitors, 0) AS visitors, coalesce(became_known, 0) AS became_known,
       {sql_pct("became_known", "visitors")} AS progress_rate, median_days
FROM (SELECT DISTINCT account_id FROM impressions) a LEFT JOIN visitors USING (account_id)
"""


def visitor_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How many anonymous visitors of each account later became known."""
    return ops.visitor_progress(stitched_impressions(spark, folder))


REFUND_RESERVE_SQL = f"""
WITH o AS (
  SELECT order_site_country AS country, refund_date, coalesce(revenue_eur, 0) AS revenue,
         coalesce(refunded_revenue_eur, 0) AS refunded, refund_date - CAST(order_date AS DATE) AS lag,
         DATE '{RESERVE_DAY}' - CAST(order_date AS DATE) AS age
  FROM ({MERGE_ORDER_REFUNDS_SQL}) m),
rates AS (
  SELECT a.age, coalesce(CAST(sum(refunded) FILTER (WHERE lag BETWEEN a.age AND {RETURN_DAYS}) AS DOUBLE)
         / nullif(sum(revenue) FILTER (WHERE refund_date IS NULL OR lag >= a.age), 0), 0) AS rate
  FROM range({RETURN_DAYS + 1}) a(age), o WHERE o.age > {RETURN_DAYS} GROUP BY 1)
SELECT country, count(*) AS open_orders, CAST(sum(revenue) AS DECIMAL(28,2)) AS open_revenue,
  sum(CAST(revenue AS DOUBLE) * coalesce(rate, 0)) AS expected_refunds,
  CAST(coalesce(sum(refunded) FILTER (WHERE lag <= {RETURN_DAYS}), 0) AS DECIMAL(28,2)) AS later_refunds
FROM o LEFT JOIN rates USING (age)
WHERE age BETWEEN 0 AND {RETURN_DAYS} AND (refund_date IS NULL OR refund_date >= DATE '{RESERVE_DAY}')
GROUP BY 1
"""


def refund_reserve(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds that recent orders will probably still cost, per country."""
    return ops.refund_reserve(read(spark, folder, "orders_refunds"), RESERVE_DAY, RETURN_DAYS)
