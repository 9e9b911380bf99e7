"""What products sell and return, and what the visits before a purchase earn.

Both read the latest version of each order, so an order counts once however often it was exported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.dates import trim_text
from adledger.functions.numeric import pct
from adledger.operators.marketing import latest_order_versions


#: Time buckets that the days before a purchase are cut into.
BUCKETS = 4


def _plain(text: str) -> Column:
    return trim_text(F.lower(text)).alias(text)


def product_refunds(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, refunds and item value by device category and condition.

    Items are summed to one row per product and order before they meet the orders. Items without
    an exported order are left out; values with a NULL factor are ignored.
    """
    value = F.col("quantity").cast("decimal(19,0)") * F.col("unit_price_eur")
    by_order = (items.where("order_id is not null")
                .groupBy("order_id", _plain("category"), _plain("condition_grade"))
                .agg(F.sum(value).alias("value")))
    latest = latest_order_versions(orders).select("order_id", "refund_date")
    refunded = F.col("refund_date").isNotNull()
    return (by_order.join(latest, "order_id").groupBy("category", "condition_grade")
            .agg(F.count("*").alias("orders"), F.count("refund_date").alias("refunded_orders"),
                 F.sum("value").alias("item_value"),
                 F.sum(F.when(~refunded, F.col("value"))).alias("net_item_value"))
            .select("category", "condition_grade", "orders", "refunded_orders",
                    pct(F.col("refunded_orders"), F.col("orders")).alias("refund_rate"),
                    F.col("item_value").cast("decimal(38,2)").alias("item_value"),
                    F.col("net_item_value").cast("decimal(38,2)").alias("net_item_value")))


def hits_before(purchases: DataFrame, hits: DataFrame, days: int) -> DataFrame:
    """Each purchase with the buyer's hits in the time buckets that the ``days`` before it touch.

    ``purchases`` has ``buyer, bought``, ``hits`` has ``buyer, event_time``. Joining on the bucket as well
    as on the buyer keeps a very active buyer's purchases from meeting hits of other months, and spreads
    that buyer over several tasks.
    """
    def bucket(time: Column) -> Column:
        return F.floor(F.unix_seconds(time.cast("timestamp")) / F.lit(days * 86_400 / BUCKETS))

    last = bucket(F.col("bought"))
    spread = purchases.withColumn("bucket", F.explode(F.sequence(last - BUCKETS, last)))
    return spread.join(hits.withColumn("bucket", bucket(F.col("event_time"))), ["buyer", "bucket"])


def multi_touch_revenue(traffic: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Revenue of unrefunded orders, shared equally among the visits that led to each.

    A visit is a session on a channel, by the buyer, at most ``days`` before the order's first
    purchase hit. Orders without a known buyer or visit go to the NULL channel.
    """
    user = F.col("user_pseudo_id")
    purchases = (traffic.where("transaction_id is not null")
                 .groupBy(F.col("transaction_id").alias("order_id"))
                 .agg(F.min(F.struct(F.isnull("event_time").alias("undated"), "event_time",
                                     user.isNull().alias("unknown"), user.alias("buyer")))
                      .alias("first"))
                 .select("order_id", "first.buyer", F.col("first.event_time").alias("bought")))
    sold = (latest_order_versions(orders).where("refund_date is null")
            .select("order_id", F.coalesce(F.col("revenue_eur").cast("double"),
                                           F.lit(0.0)).alias("revenue"))
            .join(purchases, "order_id"))
    hits = (traffic.where("session_id is not null and channel_id is not null")
            .select(user.alias("buyer"), "session_id", "channel_id", "event_time"))
    since = F.col("bought") - F.make_dt_interval(days=F.lit(days))
    known = sold.where("buyer is not null").select("order_id", "buyer", "bought")
    touches = (hits_before(known, hits, days).where(F.col("event_time").between(since, F.col("bought")))
               .select("order_id", "session_id", "channel_id").distinct()
               .groupBy("order_id", "channel_id").agg(F.count("*").alias("visits")))
    part = F.col("visits") / F.sum("visits").over(Window.partitionBy("order_id"))
    shares = touches.select("order_id", "channel_id", part.alias("part"))
    return (sold.select("order_id", "revenue").join(shares, "order_id", "left")
            .groupBy("channel_id")
            .agg(F.count("*").alias("orders"),
                 F.sum(F.col("revenue") * F.coalesce("part", F.lit(1.0))).alias("revenue")))
