"""What visitors do over time: come back, drop out before buying, become known leads or customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions.dates import trim_text
from adledger.functions.numeric import pct
from adledger.operators.marketing import filter_net_orders, latest_order_versions, session_flags

MONEY_SUM = "decimal(28,2)"


def session_visitors(traffic: DataFrame) -> DataFrame:
    """Each session's kind of visitor: ``returning``, ``new``, or ``unknown`` without any user id.

    A session is of a returning visitor if one of its users was seen before its first hit. That hit must
    belong to another session, so the first hit of each user decides, and no two sessions are compared.
    """
    hits = traffic.where("session_id is not null")
    starts = hits.groupBy("session_id").agg(F.min("event_time").alias("start"))
    named = hits.where("user_pseudo_id is not null")
    first_seen = named.groupBy("user_pseudo_id").agg(F.min("event_time").alias("seen"))
    users = (named.select("session_id", "user_pseudo_id").distinct().join(first_seen, "user_pseudo_id")
             .groupBy("session_id").agg(F.min("seen").alias("seen")))
    kind = (F.when(F.col("seen").isNull(), "unknown").when(F.col("seen") < F.col("start"), "returning")
            .otherwise("new"))
    return starts.join(users, "session_id", "left").select("session_id", kind.alias("visitor"))


def new_and_returning_visitors(traffic: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions, conversions and net revenue per channel and kind of visitor.

    An order counts once in each group that its purchase hits belong to.
    """
    group = ["channel_id", "visitor"]
    visitors = session_visitors(traffic)
    nothing = F.lit(0).cast(MONEY_SUM)
    sessions = (session_flags(traffic, "channel_id").join(visitors, "session_id").groupBy(*group)
                .agg(F.count("*").alias("sessions"), F.count_if("converted").alias("conversions"))
                .withColumn("net_revenue", nothing))
    sold = filter_net_orders(latest_order_versions(orders)).select("order_id", "revenue_eur")
    bought = (traffic.where("transaction_id is not null").join(visitors, "session_id")
              .select(*group, F.col("transaction_id").alias("order_id")).distinct())
    revenue = (bought.join(sold, "order_id").groupBy(*group)
               .agg(F.coalesce(F.sum("revenue_eur"), nothing).cast(MONEY_SUM).alias("net_revenue"))
               .select(*group, F.lit(0).alias("sessions"), F.lit(0).alias("conversions"), "net_revenue"))
    return (sessions.unionByName(revenue).groupBy(*group)
            .agg(F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions"),
                 F.sum("net_revenue").cast(MONEY_SUM).alias("net_revenue")))


def channel_funnel(traffic: DataFrame, events: DataFrame) -> DataFrame:
    """Per channel, sessions that viewed a product, then filled the cart, then bought.

    Each step counts only at or after the step before it. Purchases outside that order are counted
    apart. A session counts on every channel that it has hits on.
    """
    action = trim_text(F.lower("event_name"))
    times = events.where("session_id is not null").select("session_id", "event_time", action.alias("action"))
    views = (times.where("action = 'view_item'").groupBy("session_id")
             .agg(F.min("event_time").alias("viewed")))
    carts = (times.where("action = 'add_to_cart'").join(views, "session_id")
             .where("event_time >= viewed").groupBy("session_id").agg(F.min("event_time").alias("carted")))
    hits = traffic.where("session_id is not null")
    purchases = (hits.where("transaction_id is not null").groupBy("session_id")
                 .agg(F.max("event_time").alias("purchased")))
    sessions = hits.select("channel_id", "session_id").distinct()
    for step in (views, carts, purchases):
        sessions = sessions.join(step, "session_id", "left")
    in_order = F.coalesce(F.col("purchased") >= F.col("carted"), F.lit(False))
    return sessions.groupBy("channel_id").agg(
        F.count("*").alias("sessions"), F.count("viewed").alias("viewed"),
        F.count("carted").alias("carted"), F.count_if(in_order).alias("bought"),
        F.count_if(F.col("purchased").isNotNull() & ~in_order).alias("bought_otherwise"))


def visitor_progress(stitched: DataFrame) -> DataFrame:
    """Per account, anonymous visitors and those who later became known leads or customers.

    ``stitched`` are impressions whose cookies carry their merged label, so that a person counts once. A
    person who was known before the first anonymous impression is no visitor. The median of the days in
    between is the smallest number that at least half of them don't exceed.
    """
    category = trim_text(F.lower("custom_5"))
    anonymous = category == "visitor"

    def first(which: Column) -> Column:
        return F.min(F.when(which & F.col("cookie_id").isNotNull(), F.col("impression_date_time")))

    people = stitched.groupBy("account_id", "cookie_id").agg(
        first(anonymous).alias("came"), first(~anonymous & (category != "")).alias("known"))
    visitor = F.col("came").isNotNull() & (F.col("known").isNull() | (F.col("known") > F.col("came")))
    became = visitor & F.col("known").isNotNull()
    days = F.when(became, F.datediff("known", "came"))
    return (people.select("account_id", visitor.alias("visitor"), became.alias("became"), days.alias("days"))
            .groupBy("account_id")
            .agg(F.count_if("visitor").alias("visitors"), F.count_if("became").alias("became_known"),
                 F.expr("percentile_disc(0.5) within group (order by days)").cast("int")
                 .alias("median_days"))
            .select("account_id", "visitors", "became_known",
                    pct(F.col("became_known"), F.col("visitors")).alias("progress_rate"), "median_days"))


def refund_reserve(orders: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Refunds to expect, per country, from orders whose free-return window is still open on ``as_of``.

    Orders past their window show which share of the revenue not refunded by a given age is refunded from
    then on. Open orders are expected to follow them. ``later_refunds`` is what they did cost later on.
    """
    ordered, today = F.to_date("order_date"), F.lit(as_of).cast("date")
    lag = F.datediff("refund_date", ordered)
    known = latest_order_versions(orders).select(
        F.col("order_site_country").alias("country"), "refund_date", lag.alias("lag"),
        F.datediff(today, ordered).alias("age"), F.coalesce("revenue_eur", F.lit(0)).alias("revenue"),
        F.when(lag <= days, F.col("refunded_revenue_eur")).alias("refunded"))
    # Settled orders are summed by lag first, so that only days + 2 rows are spread over the ages.
    by_lag = (known.where((F.col("age") > days) & (F.col("lag").isNull() | (F.col("lag") >= 0)))
              .groupBy(F.least("lag", F.lit(days + 1)).alias("lag"))
              .agg(F.sum("revenue").alias("revenue"), F.sum("refunded").alias("refunded")))
    ages = F.explode(F.sequence(F.lit(0), F.least("lag", F.lit(days))))
    rates = (by_lag.select(ages.alias("age"), "revenue", "refunded").groupBy("age")
             .agg((F.sum("refunded").cast("double") / F.nullif(F.sum("revenue").cast("double"), F.lit(0.0)))
                  .alias("rate")))
    is_open = F.col("age").between(0, days) & (F.col("refund_date").isNull() | (F.col("refund_date") >= today))
    by_age = (known.where(is_open).groupBy("country", "age")
              .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"),
                   F.sum("refunded").alias("refunded")))
    expected = F.col("revenue").cast("double") * F.coalesce("rate", F.lit(0.0))
    return (by_age.join(F.broadcast(rates), "age", "left").groupBy("country")
            .agg(F.sum("orders").alias("open_orders"), F.sum("revenue").cast(MONEY_SUM).alias("open_revenue"),
                 F.sum(expected).alias("expected_refunds"),
                 F.coalesce(F.sum("refunded"), F.lit(0)).cast(MONEY_SUM).alias("later_refunds")))
