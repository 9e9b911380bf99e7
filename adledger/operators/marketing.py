"""Channel and country reports over web-analytics traffic, orders and channel costs.

Conventions shared by every report here:

* Groups are taken as stored: a NULL key is its own group, and case or trailing blanks make
  distinct groups.
* Revenue is *net* and *attributed*: every traffic row is paired with every order row whose
  ``order_id`` equals its ``transaction_id``, orders with a refund date are dropped whole, and
  nothing is deduplicated, so an order repeated on n traffic rows counts n times.
* Conversion is *gross* and per session: a session converts when any of its rows on that
  channel carries a transaction id, refunded or unmatched.
* Rounded figures use the exact ratios of :mod:`adledger.functions.numeric`.

Distinct counts are reduced to one row per (group, session) first, so the final aggregate
is a plain partial-aggregated count rather than Spark's row-doubling distinct expansion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adledger.functions.numeric import div_round, div_round_decimal, pct

MONEY_SUM = "decimal(28,2)"

PERFORMANCE_SEGMENTS = (
    "Organic / unpaid success",
    "Unprofitable / wasted spend",
    "Active paid channel",
    "Inactive channel",
)
EFFICIENCY_LABELS = (
    "Undefined / No Spend",
    "Highly Efficient",
    "Efficient",
    "Moderate",
    "Inefficient",
)


# ---------------------------------------------------------------- orders and countries

def orders_by_country(orders: DataFrame) -> DataFrame:
    """Order rows per country and each country's percentage of all order rows."""
    counted = orders.groupBy(F.col("order_site_country").alias("country")).agg(
        F.count("order_id").alias("orders"))
    total = F.sum("orders").over(Window.partitionBy())
    return counted.select("country", "orders", pct(F.col("orders"), total).alias("share_percent"))


def top_country(orders: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` countries with most order rows; ties by country in binary order, NULL last."""
    return (orders_by_country(orders)
            .orderBy(F.desc("orders"), F.asc_nulls_last("country"))
            .limit(k))


def filter_net_orders(orders: DataFrame) -> DataFrame:
    """Order rows never refunded: any refund date drops the row."""
    return orders.where(F.col("refund_date").isNull())


def order_day(orders: DataFrame) -> DataFrame:
    """Adds the order's calendar day."""
    return orders.withColumn("order_day", F.to_date("order_date"))


def _refund_figures(orders_count, refunded, revenue, refunded_revenue):
    return [
        orders_count.alias("total_orders"),
        refunded.alias("refunded_orders"),
        pct(refunded, orders_count).alias("refund_rate_per_orders"),
        revenue.cast("double").alias("total_revenue"),
        refunded_revenue.cast("double").alias("total_refunded_revenue"),
        pct(refunded_revenue, revenue).alias("refund_rate_per_revenue"),
    ]


def _refund_sums():
    return [
        F.count("order_id").alias("_orders"),
        F.count("refund_date").alias("_refunded"),
        F.sum("revenue_eur").alias("_revenue"),
        F.sum("refunded_revenue_eur").alias("_refunded_revenue"),
    ]


def refund_summary(orders: DataFrame) -> DataFrame:
    """One row of refund rates by order count and by revenue over every order row."""
    sums = orders.agg(*_refund_sums())
    return sums.select(*_refund_figures(F.col("_orders"), F.col("_refunded"),
                                        F.col("_revenue"), F.col("_refunded_revenue")))


def refunds_by_country(orders: DataFrame) -> DataFrame:
    """Refund rates per country plus the mean refunded amount per refunded order."""
    sums = orders.groupBy(F.col("order_site_country").alias("country")).agg(*_refund_sums())
    return sums.select(
        "country",
        *_refund_figures(F.col("_orders"), F.col("_refunded"),
                         F.col("_revenue"), F.col("_refunded_revenue")),
        div_round(F.col("_refunded_revenue"), F.col("_refunded"))
        .alias("avg_revenue_per_refunded_order"),
    )


def monthly_refund_trend(orders: DataFrame) -> DataFrame:
    """Refund rates for each calendar month of ordering."""
    sums = orders.groupBy(F.trunc("order_date", "month").alias("month")).agg(*_refund_sums())
    return sums.select("month", *_refund_figures(F.col("_orders"), F.col("_refunded"),
                                                 F.col("_revenue"), F.col("_refunded_revenue")))


def daily_country_revenue(orders: DataFrame) -> DataFrame:
    """Daily gross, net and refunded revenue per country; empty sums read 0."""
    zero = F.lit(0).cast(MONEY_SUM)
    return (orders.groupBy(F.col("order_site_country").alias("country"),
                           F.to_date("order_date").alias("order_day"))
            .agg(F.count("order_id").alias("orders"),
                 F.count("refund_date").alias("refunded_orders"),
                 F.coalesce(F.sum("revenue_eur"), zero).alias("gross_revenue"),
                 F.coalesce(F.sum(F.when(F.col("refund_date").isNull(), F.col("revenue_eur"))),
                            zero).alias("net_revenue"),
                 F.coalesce(F.sum("refunded_revenue_eur"), zero).alias("refunded_revenue")))


def _refund_lag(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("refund_date").isNotNull())
            .select(F.col("order_site_country").alias("country"), "revenue_eur",
                    "refunded_revenue_eur",
                    F.datediff("refund_date", F.to_date("order_date")).alias("lag")))


def audit_refund_policy(orders: DataFrame, days: int = 30) -> DataFrame:
    """Per country: refunds, those after the free-return window, before the order, and partial."""
    lagged = (orders.select(F.col("order_site_country").alias("country"), "refund_date",
                            "revenue_eur", "refunded_revenue_eur",
                            F.datediff("refund_date", F.to_date("order_date")).alias("lag")))
    refunded = F.col("refund_date").isNotNull()
    return lagged.groupBy("country").agg(
        F.count_if(refunded).alias("refunds"),
        F.count_if(refunded & (F.col("lag") > days)).alias("late_refunds"),
        F.count_if(refunded & (F.col("lag") < 0)).alias("early_refunds"),
        F.count_if(refunded & ~F.col("refunded_revenue_eur").eqNullSafe(F.col("revenue_eur")))
        .alias("partial_refunds"),
    )


def refund_lag_by_country(orders: DataFrame, days: int = 30) -> DataFrame:
    """Distribution of days from order to refund per country.

    The median is the smallest lag L with at least half of the country's refunds at or
    below L. It is read from a histogram of (country, lag) counts, so a country holding most
    refunds never has its rows gathered into one task: the window runs over distinct lags.
    """
    hist = (_refund_lag(orders).groupBy("country", "lag").agg(F.count("*").alias("n")))
    by_lag = Window.partitionBy("country").orderBy("lag").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    lag = F.col("lag")
    n = F.col("n")
    cumulative = (hist.withColumn("_cum", F.sum(n).over(by_lag))
                  .withColumn("_total", F.sum(n).over(Window.partitionBy("country"))))
    return cumulative.groupBy("country").agg(
        F.sum(n).alias("refunds"),
        F.sum(F.when((lag >= 0) & (lag <= days), n).otherwise(0)).alias("within_window"),
        F.sum(F.when(lag > days, n).otherwise(0)).alias("after_window"),
        F.sum(F.when(lag < 0, n).otherwise(0)).alias("negative_lag"),
        F.min(lag).cast("int").alias("min_lag"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_total"), lag)).cast("int").alias("median_lag"),
        F.max(lag).cast("int").alias("max_lag"),
    )


def repeated_order_ids(orders: DataFrame) -> DataFrame:
    """Order ids on two or more export rows, with how many distinct versions they carry."""
    whole_row = F.struct(*[F.col(c) for c in orders.columns])
    return (orders.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count("*").alias("order_rows"),
                 F.count_distinct(whole_row).alias("_distinct"),
                 F.count("refund_date").alias("refunded_rows"),
                 F.min("updated_at").alias("first_updated_at"),
                 F.max("updated_at").alias("last_updated_at"))
            .where(F.col("order_rows") > 1)
            .select("order_id", "order_rows", F.col("_distinct").alias("distinct_rows"),
                    "refunded_rows", "first_updated_at", "last_updated_at"))


def latest_order_versions(orders: DataFrame) -> DataFrame:
    """One row per non-NULL order id: the greatest ``updated_at``, a refunded row on a tie.

    Remaining ties between different rows are broken by the other columns, so reruns and
    recomputation pick the same row. Implemented as a partial-aggregated ``max`` of a struct,
    which needs no sort and combines map-side.
    """
    cols = orders.columns
    rank = F.struct(
        F.col("updated_at"),
        F.col("refund_date").isNotNull(),
        *[F.col(c) for c in cols if c not in ("order_id", "updated_at")],
        F.struct(*[F.col(c) for c in cols]).alias("row"),
    )
    best = (orders.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.max(rank).alias("_best")))
    return best.select(*[F.col(f"_best.row.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------- traffic and channels

def session_flags(traffic: DataFrame, *keys: str) -> DataFrame:
    """One row per (keys…, session_id) with whether any of its rows carries a transaction.

    Rows with a NULL session keep one row per key group, so groups whose sessions are all
    NULL still appear later with zero counts.
    """
    return (traffic.groupBy(*keys, "session_id")
            .agg(F.max(F.col("transaction_id").isNotNull()).alias("converted")))


def session_counts(traffic: DataFrame, *keys: str) -> DataFrame:
    """Distinct non-NULL sessions and converting sessions per key group, in two aggregates.

    The first aggregate (keyed by session as well) spreads a hot channel over many tasks;
    the second is a partial-aggregated count.
    """
    has_session = F.col("session_id").isNotNull()
    return (session_flags(traffic, *keys)
            .groupBy(*keys)
            .agg(F.count("session_id").alias("total_sessions"),
                 F.count_if(has_session & F.col("converted")).alias("conversions")))


def session_conversions(traffic: DataFrame) -> DataFrame:
    """Distinct sessions and converting sessions per channel (NULL channel included)."""
    return session_counts(traffic, "channel_id")


def attributed_order_rows(traffic: DataFrame, orders: DataFrame) -> DataFrame:
    """Every traffic row paired with every order row it carries, refunded or not."""
    t = traffic.select("channel_id", "session_id", "transaction_id", "user_pseudo_id",
                       "event_time")
    o = orders.select("order_id", "order_site_country", "order_date", "revenue_eur",
                      "refund_date", "refunded_revenue_eur", "updated_at")
    return (t.join(o, t["transaction_id"] == o["order_id"], "inner")
            .drop("order_id"))


def net_attributed_pairs(traffic: DataFrame, orders: DataFrame,
                         traffic_cols: tuple[str, ...] = ("channel_id",),
                         order_cols: tuple[str, ...] = ("order_date", "revenue_eur")) -> DataFrame:
    """Traffic rows joined to the never-refunded order rows they carry (no deduplication).

    Only the requested columns travel through the join; both sides are filtered to non-NULL
    keys before the shuffle.
    """
    t = traffic.where(F.col("transaction_id").isNotNull()).select("transaction_id", *traffic_cols)
    o = (filter_net_orders(orders).where(F.col("order_id").isNotNull())
         .select("order_id", *order_cols))
    return t.join(o, t["transaction_id"] == o["order_id"], "inner")


def daily_net_revenue(traffic: DataFrame, orders: DataFrame) -> DataFrame:
    """Net attributed revenue per channel and order day."""
    pairs = net_attributed_pairs(traffic, orders)
    return (pairs.groupBy("channel_id", F.to_date("order_date").alias("order_day"))
            .agg(F.sum("revenue_eur").cast(MONEY_SUM).alias("revenue_per_day")))


def _channel_revenue_exact(daily: DataFrame) -> DataFrame:
    """Mean and total of the non-NULL daily values per channel, exact decimals."""
    return (daily.groupBy("channel_id")
            .agg(F.sum("revenue_per_day").alias("_sum"),
                 F.count("revenue_per_day").alias("_days"))
            .select("channel_id",
                    div_round_decimal(F.col("_sum"), F.col("_days")).alias("avg_daily_revenue"),
                    F.round(F.col("_sum"), 2).cast("decimal(38,2)").alias("total_revenue")))


def channel_revenue(daily: DataFrame) -> DataFrame:
    """Average daily and total net revenue per channel over days with attributed sales."""
    exact = _channel_revenue_exact(daily)
    return exact.select("channel_id", F.col("avg_daily_revenue").cast("double"),
                        F.col("total_revenue").cast("double"))


def conversion_rate(conversions: DataFrame, name: str = "conversion_rate") -> DataFrame:
    """Adds 100 × conversions / sessions, rounded; NULL with no sessions."""
    return conversions.withColumn(name, pct(F.col("conversions"), F.col("total_sessions")))


def _channel_base(traffic: DataFrame, orders: DataFrame) -> DataFrame:
    """Conversions joined to exact revenue figures; a NULL channel never matches revenue."""
    conv = session_conversions(traffic)
    rev = _channel_revenue_exact(daily_net_revenue(traffic, orders))
    zero = F.lit(0).cast("decimal(38,2)")
    return (conv.join(rev, "channel_id", "left")
            .select("channel_id", "total_sessions", "conversions",
                    F.coalesce("avg_daily_revenue", zero).alias("_daily"),
                    F.coalesce("total_revenue", zero).alias("_total")))


def channel_performance(traffic: DataFrame, orders: DataFrame) -> DataFrame:
    """Conversion rate and average daily net revenue per channel, ordered NULL first."""
    base = _channel_base(traffic, orders)
    return (base.select("channel_id",
                        pct(F.col("conversions"), F.col("total_sessions")).alias("conversion_rate"),
                        F.col("_daily").cast("double").alias("avg_daily_revenue"))
            .orderBy(F.asc_nulls_first("channel_id")))


def classify_segment(spend, daily):
    """Four-way performance label from raw spend and zero-filled daily revenue."""
    return (F.when((spend == 0) & (daily > 0), PERFORMANCE_SEGMENTS[0])
            .when((spend > 0) & (daily == 0), PERFORMANCE_SEGMENTS[1])
            .when((spend > 0) & (daily > 0), PERFORMANCE_SEGMENTS[2])
            .otherwise(PERFORMANCE_SEGMENTS[3]))


def classify_efficiency(spend, roas, bands=(100, 20, 1)):
    """Five-way efficiency label; first match wins, unknown spend is inefficient."""
    return (F.when(spend == 0, EFFICIENCY_LABELS[0])
            .when(roas >= bands[0], EFFICIENCY_LABELS[1])
            .when(roas >= bands[1], EFFICIENCY_LABELS[2])
            .when(roas >= bands[2], EFFICIENCY_LABELS[3])
            .otherwise(EFFICIENCY_LABELS[4]))


def efficiency_report(base: DataFrame, channels: DataFrame, days: int = 30,
                      partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Shares, run rate, cost, ROAS and labels from per-channel conversions and revenue.

    ``base`` has the key columns, ``channel_id``, ``total_sessions``, ``conversions`` and exact
    decimals ``_daily`` and ``_total`` (zero-filled). Every channels row with an equal id yields
    a row; channels without traffic are absent. Shares are taken within ``partition_by``.
    """
    spend_rows = channels.select("channel_id", F.col("av_monthly_spend").alias("_spend"))
    joined = base.join(spend_rows, "channel_id", "left")
    monthly = F.col("_daily") * F.lit(days)
    everything = Window.partitionBy(*partition_by)
    roas_exact = div_round_decimal(monthly, F.col("_spend"))
    report = joined.select(
        *partition_by,
        "channel_id",
        pct(F.col("conversions"), F.col("total_sessions")).alias("conversion_rate_percent"),
        F.col("_daily").cast("double").alias("avg_daily_revenue"),
        monthly.cast("double").alias("avg_monthly_revenue"),
        F.col("_total").cast("double").alias("total_revenue"),
        F.coalesce(F.col("_spend"), F.lit(0)).cast("double").alias("channel_cost"),
        pct(F.col("_total"), F.sum("_total").over(everything)).alias("share_of_total_revenue_td"),
        pct(monthly, F.sum(monthly).over(everything)).alias("share_of_total_monthly_revenue"),
        F.coalesce(roas_exact, F.lit(0)).cast("double").alias("roas"),
        classify_segment(F.col("_spend"), F.col("_daily")).alias("performance_segment"),
        classify_efficiency(F.col("_spend"), roas_exact).alias("efficiency_classification"),
    )
    return report


def channel_efficiency(traffic: DataFrame, orders: DataFrame, channels: DataFrame,
                       days: int = 30) -> DataFrame:
    """Per channel: conversion, run rate, cost, revenue shares, ROAS and two labels."""
    base = _channel_base(traffic, orders)
    return (efficiency_report(base, channels, days)
            .orderBy(F.asc_nulls_first("channel_id")))


def monthly_channel_efficiency(traffic: DataFrame, orders: DataFrame, channels: DataFrame,
                               days: int = 30) -> DataFrame:
    """The channel efficiency report computed separately for each calendar month.

    Sessions and conversions come from the month's hits (by ``event_time``); revenue from
    the month's kept pairs (by ``order_date``). Shares are within the month. A channel
    appears in a month when it has hits in that month.
    """
    month_traffic = traffic.withColumn("month", F.trunc("event_time", "month"))
    conv = session_counts(month_traffic, "month", "channel_id")
    pairs = net_attributed_pairs(traffic, orders)
    daily = (pairs.groupBy(F.trunc("order_date", "month").alias("month"), "channel_id",
                           F.to_date("order_date").alias("order_day"))
             .agg(F.sum("revenue_eur").alias("revenue_per_day")))
    rev = (daily.groupBy("month", "channel_id")
           .agg(F.sum("revenue_per_day").alias("_sum"), F.count("revenue_per_day").alias("_days"))
           .select("month", "channel_id",
                   div_round_decimal(F.col("_sum"), F.col("_days")).alias("_avg"),
                   F.round("_sum", 2).cast("decimal(38,2)").alias("_tot")))
    zero = F.lit(0).cast("decimal(38,2)")
    base = (conv.join(rev, ["month", "channel_id"], "left")
            .select("month", "channel_id", "total_sessions", "conversions",
                    F.coalesce("_avg", zero).alias("_daily"),
                    F.coalesce("_tot", zero).alias("_total")))
    return (efficiency_report(base, channels, days, partition_by=("month",))
            .orderBy("month", F.asc_nulls_first("channel_id")))


def channel_order_value(traffic: DataFrame, orders: DataFrame) -> DataFrame:
    """Per channel: conversion rate beside net revenue per attributed order row."""
    conv = session_conversions(traffic)
    pairs = (net_attributed_pairs(traffic, orders, order_cols=("revenue_eur",))
             .groupBy("channel_id")
             .agg(F.count("*").alias("_rows"), F.sum("revenue_eur").alias("_rev")))
    joined = conv.join(pairs, conv["channel_id"].eqNullSafe(pairs["channel_id"]), "left")
    rows = F.coalesce(pairs["_rows"], F.lit(0))
    revenue = F.coalesce(pairs["_rev"], F.lit(0)).cast(MONEY_SUM)
    return joined.select(
        conv["channel_id"],
        pct(conv["conversions"], conv["total_sessions"]).alias("conversion_rate"),
        rows.alias("order_rows"),
        revenue.alias("net_revenue"),
        div_round(revenue, rows).alias("revenue_per_order"),
    )


def channel_country_revenue(traffic: DataFrame, orders: DataFrame) -> DataFrame:
    """Net attributed revenue per channel and shop country."""
    pairs = net_attributed_pairs(traffic, orders,
                                 order_cols=("order_site_country", "revenue_eur"))
    return (pairs.groupBy("channel_id", F.col("order_site_country").alias("country"))
            .agg(F.count("*").alias("order_rows"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("revenue_eur").cast(MONEY_SUM).alias("net_revenue")))


def _week_start(c):
    return F.to_date(F.date_trunc("week", c))


def weekly_channel_report(traffic: DataFrame, orders: DataFrame) -> DataFrame:
    """Weekly (Monday-start) sessions, conversions and net attributed revenue per channel.

    Session counts and revenue are aggregated separately and stacked, then summed per
    (channel, week); a NULL channel stays its own group without any null-safe join.
    """
    hits = traffic.withColumn("week_start", _week_start(F.col("event_time")))
    sessions = (session_counts(hits, "channel_id", "week_start")
                .select("channel_id", "week_start", F.col("total_sessions").alias("sessions"),
                        "conversions", F.lit(None).cast(MONEY_SUM).alias("_rev")))
    revenue = (net_attributed_pairs(traffic, orders)
               .groupBy("channel_id", _week_start(F.col("order_date")).alias("week_start"))
               .agg(F.sum("revenue_eur").cast(MONEY_SUM).alias("_rev"))
               .select("channel_id", "week_start", F.lit(0).cast("long").alias("sessions"),
                       F.lit(0).cast("long").alias("conversions"), "_rev"))
    return (sessions.unionByName(revenue)
            .groupBy("channel_id", "week_start")
            .agg(F.sum("sessions").alias("sessions"), F.sum("conversions").alias("conversions"),
                 F.coalesce(F.sum("_rev"), F.lit(0)).cast(MONEY_SUM).alias("net_revenue")))
