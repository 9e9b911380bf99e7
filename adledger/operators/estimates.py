"""Approximate counts and quantiles, revenue anomalies and a per-channel revenue forecast.

Approximate distinct counts use Spark's DataSketches HLL functions, whose fixed-size
sketches merge map-side; quantiles use ``percentile_approx``, whose summaries are
bounded in size whatever a group holds. The daily series behind anomalies and forecasts is
a calendar of channel-days, bounded by the number of days, not by the number of hits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(col, lg_k: int = 16):
    """Estimated distinct non-NULL values of ``col``, as a double (0 for none).

    A DataSketches HLL sketch of 2^16 buckets: relative standard error about 0.4%, so a 2%
    bound sits at some five standard errors. The aggregation buffer is one compact binary
    sketch (at most ~32 KB, exact list mode while a group is small) that merges map-side,
    so memory per group stays fixed however many rows a hot group holds.
    """
    value = F.concat(F.lit("="), F.col(col) if isinstance(col, str) else col)  # "" counts as well
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("double")


def approx_session_conversions(traffic: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct sessions and converting sessions per channel."""
    converting = F.when(F.col("transaction_id").isNotNull(), F.col("session_id"))
    return traffic.groupBy("channel_id").agg(
        approx_distinct(F.col("session_id"), lg_k).alias("total_sessions_estimate"),
        approx_distinct(converting, lg_k).alias("conversions_estimate"))


def approx_distinct_users_by_channel(traffic: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct users and sessions per channel."""
    return traffic.groupBy("channel_id").agg(
        approx_distinct(F.col("user_pseudo_id"), lg_k).alias("users_estimate"),
        approx_distinct(F.col("session_id"), lg_k).alias("sessions_estimate"))


def approx_cookie_activity(impressions: DataFrame) -> DataFrame:
    """Distinct impression times per cookie for heavy-cookie screening, with row counts.

    The count must stay within 5% for every cookie, and most cookies have only a handful of
    distinct times: one register collision in a fixed-size sketch already puts a count of
    14 at 13. Spark's HyperLogLog keeps dense registers per group, so a precision that makes
    such collisions rare would cost tens of kilobytes per cookie. The count is therefore
    exact: (cookie, time) pairs are deduplicated map-side before the shuffle, which is the
    cheapest plan that meets the bound.
    """
    return impressions.groupBy("cookie_id").agg(
        F.count_distinct("impression_date_time").cast("double").alias("impcnt_estimate"),
        F.count("*").alias("rows"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per country.

    The rank error is at most n / ``accuracy`` per group.
    """
    value = F.col("revenue_eur").cast("double")
    per_country = (orders.where(F.col("revenue_eur").isNotNull())
                   .groupBy(F.col("order_site_country").alias("country"))
                   .agg(F.count("*").alias("n"),
                        F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return per_country.select("country", "n", F.col("_q")[0].alias("p50"),
                              F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def _day_bounds(daily: DataFrame) -> tuple[dt.date, dt.date] | None:
    row = daily.agg(F.min("order_day").alias("a"), F.max("order_day").alias("b")).first()
    if row is None or row["a"] is None:
        return None
    return row["a"], row["b"]


def daily_calendar(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every channel of ``daily`` on every day from ``first`` to ``last``; missing days read 0.

    The calendar is generated per channel and stacked with the observed values, then summed,
    so a NULL channel stays its own group without a null-safe join.
    """
    days = F.sequence(F.lit(first), F.lit(last))
    calendar = (daily.select("channel_id").distinct()
                .select("channel_id", F.explode(days).alias("order_day"),
                        F.lit(0.0).alias("revenue")))
    observed = daily.select("channel_id", "order_day",
                            F.coalesce(F.col("revenue_per_day").cast("double"), F.lit(0.0))
                            .alias("revenue"))
    return (calendar.unionByName(observed)
            .groupBy("channel_id", "order_day").agg(F.sum("revenue").alias("revenue")))


def daily_revenue_anomalies(daily: DataFrame, baseline_days: int = 28,
                            threshold: float = 3.0) -> DataFrame:
    """Channel-days whose revenue is more than ``threshold`` standard deviations from the
    mean of the previous ``baseline_days`` days (population deviation, zero-filled days)."""
    schema = "channel_id bigint, order_day date, revenue double, baseline_mean double, " \
             "baseline_sd double, z double"
    bounds = _day_bounds(daily)
    if bounds is None:
        return daily.sparkSession.createDataFrame([], schema)
    first, last = bounds
    series = daily_calendar(daily, first, last)
    before = (Window.partitionBy("channel_id").orderBy("order_day")
              .rowsBetween(-baseline_days, -1))
    scored = (series
              .withColumn("baseline_mean", F.avg("revenue").over(before))
              .withColumn("baseline_sd", F.stddev_pop("revenue").over(before))
              .where(F.col("order_day") >= F.date_add(F.lit(first), baseline_days))
              .withColumn("z", (F.col("revenue") - F.col("baseline_mean")) / F.col("baseline_sd")))
    return (scored.where((F.col("baseline_sd") > 0) & (F.abs(F.col("z")) > threshold))
            .select("channel_id", "order_day", "revenue", "baseline_mean", "baseline_sd", "z"))


def channel_revenue_forecast(daily: DataFrame) -> DataFrame:
    """Next calendar month's net attributed revenue per channel from a linear daily trend.

    The zero-filled daily series of each channel is fitted by ordinary least squares on the
    day number, computed from five sums (one aggregate, no per-channel Python); the forecast
    is the fitted line summed over the days of the month after the last day, floored at 0.
    """
    schema = ("channel_id bigint, history_days bigint, mean_daily_revenue double, "
              "trend_per_day double, forecast_month date, forecast_revenue double")
    bounds = _day_bounds(daily)
    if bounds is None:
        return daily.sparkSession.createDataFrame([], schema)
    first, last = bounds
    month_start = (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    month_end = (month_start + dt.timedelta(days=32)).replace(day=1) - dt.timedelta(days=1)
    t0 = (month_start - first).days
    t1 = (month_end - first).days
    series = daily_calendar(daily, first, last).withColumn(
        "t", F.datediff("order_day", F.lit(first)).cast("double"))
    sums = series.groupBy("channel_id").agg(
        F.count("*").alias("n"), F.sum("t").alias("st"), F.sum("revenue").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("revenue")).alias("sty"))
    n, st, sy, stt, sty = (F.col(c) for c in ("n", "st", "sy", "stt", "sty"))
    denom = n * stt - st * st
    slope = F.when(denom != 0, (n * sty - st * sy) / denom).otherwise(F.lit(0.0))
    intercept = (sy - slope * st) / n
    days_ahead = t1 - t0 + 1
    t_sum = (t0 + t1) * days_ahead / 2.0
    forecast = intercept * F.lit(float(days_ahead)) + slope * F.lit(t_sum)
    return sums.select(
        "channel_id", F.col("n").alias("history_days"), (sy / n).alias("mean_daily_revenue"),
        slope.alias("trend_per_day"), F.lit(month_start).alias("forecast_month"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_revenue"))
