"""Data-quality audits over traffic, orders and channel costs.

Each audit aggregates both sides to one row per key before joining, so a transaction
repeated on many traffic rows or many order versions is counted, not multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY_SUM = "decimal(28,2)"


def audit_users_vs_sessions(traffic: DataFrame) -> DataFrame:
    """Per channel: distinct users and sessions, flagging more users than sessions."""
    counts = traffic.groupBy("channel_id").agg(
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"))
    return counts.withColumn("users_exceed_sessions", F.col("users") > F.col("sessions"))


def audit_wasted_spend(traffic: DataFrame, channels: DataFrame) -> DataFrame:
    """Channels with positive spend and no converting session, including those with no traffic."""
    spend = (channels.where(F.col("channel_id").isNotNull())
             .groupBy("channel_id")
             .agg(F.max("av_monthly_spend").alias("monthly_spend"),
                  F.max(F.col("av_monthly_spend") > 0).alias("_spends"))
             .where(F.col("_spends")))
    activity = (traffic.where(F.col("channel_id").isNotNull())
                .groupBy("channel_id")
                .agg(F.count("*").alias("_rows"),
                     F.count_if(F.col("session_id").isNotNull()
                                & F.col("transaction_id").isNotNull()).alias("_converting")))
    joined = spend.join(activity, "channel_id", "left")
    return (joined.where(F.coalesce(F.col("_converting"), F.lit(0)) == 0)
            .select("channel_id", "monthly_spend",
                    F.coalesce(F.col("_rows"), F.lit(0)).alias("traffic_rows")))


def orphan_transactions(traffic: DataFrame, orders: DataFrame) -> DataFrame:
    """Transaction ids in traffic that match no order row."""
    purchases = traffic.where(F.col("transaction_id").isNotNull())
    known = orders.where(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("transaction_id")).distinct()
    orphans = purchases.join(known, "transaction_id", "left_anti")
    return orphans.groupBy("transaction_id").agg(
        F.count("*").alias("traffic_rows"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("channel_id").alias("channels"),
        F.min("event_time").alias("first_event_time"))


def transaction_fanout(traffic: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose revenue is multiplied in attribution, with the pair counts."""
    t = (traffic.where(F.col("transaction_id").isNotNull())
         .groupBy("transaction_id")
         .agg(F.count("*").alias("traffic_rows"),
              F.count_distinct("session_id").alias("sessions"),
              F.count_distinct("channel_id").alias("channels")))
    o = (orders.where(F.col("order_id").isNotNull())
         .groupBy(F.col("order_id").alias("transaction_id"))
         .agg(F.count("*").alias("order_rows"),
              F.count_if(F.col("refund_date").isNull()).alias("_net_rows")))
    joined = t.join(o, "transaction_id", "inner")
    pairs = F.col("traffic_rows") * F.col("order_rows")
    return (joined.where(pairs > 1)
            .select("transaction_id", "traffic_rows", "order_rows", pairs.alias("pairs"),
                    (F.col("traffic_rows") * F.col("_net_rows")).alias("net_pairs"),
                    "sessions", "channels"))


def unattributed_orders(orders: DataFrame, traffic: DataFrame) -> DataFrame:
    """Per country, orders that no traffic row attributes to a channel."""
    carried = (traffic.where(F.col("transaction_id").isNotNull())
               .select(F.col("transaction_id").alias("order_id")).distinct())
    lonely = (orders.where(F.col("order_id").isNotNull())
              .join(carried, "order_id", "left_anti"))
    return lonely.groupBy(F.col("order_site_country").alias("country")).agg(
        F.count_distinct("order_id").alias("orders"),
        F.count("*").alias("order_rows"),
        F.sum("revenue_eur").cast(MONEY_SUM).alias("gross_revenue"))


def multi_channel_sessions(traffic: DataFrame) -> DataFrame:
    """Sessions seen on more than one channel, which every channel report counts once each.

    One row per non-NULL session id with hits on two or more distinct non-NULL channels:
    the channels, the hit count, whether any hit carries a transaction, and the first and
    last hit. Reduced to one row per (session, channel) first, so no session's hits are
    gathered before the map-side combine.
    """
    per_channel = (traffic.where(F.col("session_id").isNotNull() & F.col("channel_id").isNotNull())
                   .groupBy("session_id", "channel_id")
                   .agg(F.count("*").alias("_hits"),
                        F.max(F.col("transaction_id").isNotNull()).alias("_converted"),
                        F.min("event_time").alias("_first"), F.max("event_time").alias("_last")))
    return (per_channel.groupBy("session_id")
            .agg(F.count("*").alias("channels"), F.sum("_hits").alias("hits"),
                 F.max("_converted").alias("converted"),
                 F.min("_first").alias("first_event_time"), F.max("_last").alias("last_event_time"))
            .where(F.col("channels") > 1))
