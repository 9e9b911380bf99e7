"""Approximate jobs stay within their bounds; anomalies, forecasts and models check out."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from adledger.models import classifiers
from adledger.operators import audits, estimates, identity, marketing
from adledger.plans import insights
from sample_tables import scale_dir


def _within(estimate, exact, rel):
    return (exact == 0 and estimate == 0) or abs(estimate - exact) <= rel * exact


def test_approx_session_conversions_within_two_percent(spark):
    folder = scale_dir("sf0.01")
    approx = {r[0]: r for r in insights.approx_session_conversions(spark, folder).collect()}
    traffic = spark.read.parquet(f"{folder}/ga4_traffic.parquet")
    for r in marketing.session_conversions(traffic).collect():
        a = approx[r.channel_id]
        assert _within(a.total_sessions_estimate, r.total_sessions, 0.02)
        assert _within(a.conversions_estimate, r.conversions, 0.02)


def test_approx_users_within_two_percent(spark):
    folder = scale_dir("odd")
    approx = {r[0]: r for r in insights.approx_distinct_users_by_channel(spark, folder).collect()}
    traffic = spark.read.parquet(f"{folder}/ga4_traffic.parquet")
    for r in audits.audit_users_vs_sessions(traffic).collect():
        assert _within(approx[r.channel_id].users_estimate, r.users, 0.02)
        assert _within(approx[r.channel_id].sessions_estimate, r.sessions, 0.02)


def test_approx_cookie_activity_within_five_percent(spark):
    folder = scale_dir("sf0.01")
    impressions = spark.read.parquet(f"{folder}/impressions.parquet")
    approx = {r.cookie_id: r for r in estimates.approx_cookie_activity(impressions).collect()}
    for r in identity.cookie_activity(impressions).collect():
        assert _within(approx[r.cookie_id].impcnt_estimate, r.impcnt, 0.05)
        assert approx[r.cookie_id].rows == r.rows


def test_quantile_rank_error(spark):
    rows = [("A", f"{v}.00") for v in range(1, 41)] + [("B", "5.00")] + [(None, "7.50")]
    df = spark.createDataFrame(rows, "order_site_country string, revenue_eur string").select(
        "order_site_country", F.col("revenue_eur").cast("decimal(18,2)").alias("revenue_eur"))
    got = {r.country: r for r in estimates.approx_order_value_quantiles(df).collect()}
    assert got["A"].n == 40 and got["A"].p50 == 20.0 and got["A"].p90 == 36.0
    assert got["B"].p99 == 5.0 and got[None].p50 == 7.5


def _daily_frame(spark, values):
    start = dt.date(2024, 1, 1)
    rows = [(ch, start + dt.timedelta(days=i), v) for ch, series in values.items()
            for i, v in enumerate(series) if v is not None]
    return spark.createDataFrame(rows, "channel_id long, order_day date, revenue_per_day double") \
        .withColumn("revenue_per_day", F.col("revenue_per_day").cast("decimal(28,2)"))


def test_anomalies_match_brute_force(spark):
    rng = random.Random(7)
    series = {1: [rng.choice([None, 10.0, 12.0, 11.0]) for _ in range(60)],
              None: [5.0] * 40 + [50.0] + [5.0] * 19}
    series[1][45] = 400.0
    got = {(r.channel_id, r.order_day): r.z
           for r in estimates.daily_revenue_anomalies(_daily_frame(spark, series)).collect()}
    expected = {}
    start = dt.date(2024, 1, 1)
    for ch, values in series.items():
        filled = [v or 0.0 for v in values]
        for i in range(28, 60):
            window = np.array(filled[i - 28:i])
            sd = window.std()
            if sd > 0 and abs((filled[i] - window.mean()) / sd) > 3:
                expected[(ch, start + dt.timedelta(days=i))] = (filled[i] - window.mean()) / sd
    assert set(got) == set(expected)
    for key, z in expected.items():
        assert abs(got[key] - z) < 1e-6


def test_forecast_matches_least_squares(spark):
    series = {1: [float(i) * 2 + 3 for i in range(31)], 2: [None] * 30 + [9.0]}
    got = {r.channel_id: r for r in
           estimates.channel_revenue_forecast(_daily_frame(spark, series)).collect()}
    for ch, values in series.items():
        y = np.array([v or 0.0 for v in values])
        slope, intercept = np.polyfit(np.arange(len(y)), y, 1)
        t = np.arange(31, 31 + 29)
        assert got[ch].forecast_month == dt.date(2024, 2, 1)
        assert abs(got[ch].forecast_revenue - max(0.0, float((intercept + slope * t).sum()))) < 1e-6
        assert abs(got[ch].trend_per_day - slope) < 1e-9


def test_refund_model_learns_country_risk(spark):
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        country = rng.choice(["AA", "BB", "CC"])
        refunded = rng.random() < {"AA": 0.9, "BB": 0.1, "CC": 0.1}[country]
        when = dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)
        rows.append((i, country, when, f"{rng.randint(10, 500)}.00",
                     when.date() + dt.timedelta(days=3) if refunded else None, None, when))
    df = spark.createDataFrame(rows, "order_id long, order_site_country string, "
                               "order_date timestamp_ntz, revenue_eur string, refund_date date, "
                               "refunded_revenue_eur string, updated_at timestamp_ntz")
    df = df.withColumn("revenue_eur", F.col("revenue_eur").cast("decimal(18,2)")) \
           .withColumn("refunded_revenue_eur", F.col("refunded_revenue_eur").cast("decimal(18,2)"))
    scored = classifiers.refund_risk_model(df)
    metrics = classifiers.holdout_metrics(scored, "refunded", "refund_probability")
    assert metrics["rows"] > 300 and metrics["accuracy"] > 0.8 and metrics["auc"] > 0.8
    assert scored.count() == 3000


def test_bot_classifier_separates_spread_cookies(spark):
    rng = random.Random(5)
    rows, n = [], 0
    for c in range(400):
        bot = c % 10 == 0
        times = 200 if bot else rng.randint(1, 20)
        for t in range(times):
            n += 1
            rows.append((n, rng.randint(1, 30) if bot else 1, f"c{c}", "Visitor", None,
                         f"10.0.{rng.randint(0, 200) if bot else c % 3}.1", "agent", "en",
                         dt.datetime(2024, 1, 1) + dt.timedelta(minutes=t * (97 if bot else 1))))
    df = spark.createDataFrame(rows, "impression_id long, account_id long, cookie_id string, "
                               "custom_5 string, custom_9 string, client_ip_address string, "
                               "browser_agent_string string, browser_language string, "
                               "impression_date_time timestamp_ntz")
    scored = classifiers.over_limit_classifier(df)
    metrics = classifiers.holdout_metrics(scored, "over_limit", "bot_probability")
    assert metrics["accuracy"] > 0.9
    assert scored.count() == 400


def test_reviewed_labels_find_more_than_the_activity_limit(spark):
    folder = scale_dir("sf0.1")
    labelled = spark.read.parquet(f"{folder}/labelled_impressions.parquet")
    impressions = spark.read.parquet(f"{folder}/impressions.parquet")
    scored, reviewed = classifiers.bot_cookie_classifier(impressions, labelled)
    reviewed = reviewed.cache()
    precision, recall = classifiers.precision_and_recall(reviewed, "automated", "predicted_bot")
    _, by_limit = classifiers.precision_and_recall(reviewed, "automated", "over_limit")
    print("held-out precision, recall, recall of the limit:", precision, recall, by_limit)
    assert precision > 0.8 and recall > 0.7 > by_limit + 0.5
    cookies = impressions.where("cookie_id is not null").select("cookie_id").distinct().count()
    assert scored.count() == cookies == scored.select("cookie_id").distinct().count()


def test_conversion_model_scores_every_session(spark):
    folder = scale_dir("sf0.01")
    traffic = spark.read.parquet(f"{folder}/ga4_traffic.parquet")
    scored = classifiers.conversion_propensity_model(traffic)
    sessions = traffic.where("session_id IS NOT NULL").select("channel_id", "session_id").distinct()
    assert scored.count() == sessions.count()
    assert scored.where((F.col("conversion_probability") < 0)
                        | (F.col("conversion_probability") > 1)).count() == 0


def _observe_something(spark):
    """What a load does when it counts the rows it writes."""
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 3}


def test_refund_model_scores_after_observed_metrics(spark):
    _observe_something(spark)
    start = dt.datetime(2024, 1, 1)
    rows = [(i, "AA" if i % 2 else "BB", start + dt.timedelta(hours=i), start.date() if i % 4 == 1 else None,
             start) for i in range(100)]
    orders = spark.createDataFrame(rows, "order_id long, order_site_country string, order_date timestamp_ntz, "
                                         "refund_date date, updated_at timestamp_ntz")
    money = F.lit("20.00").cast("decimal(18,2)")
    orders = orders.withColumn("revenue_eur", money).withColumn("refunded_revenue_eur", money)
    scored = classifiers.refund_risk_model(orders).collect()
    assert sorted(r.order_id for r in scored) == list(range(100))
    assert all(0 < r.refund_probability < 1 for r in scored)


def test_conversion_model_scores_after_observed_metrics(spark):
    _observe_something(spark)
    start = dt.datetime(2024, 1, 1)
    rows = [(i % 3, f"s{i // 2}", f"u{i // 4}", f"t{i}" if i % 6 == 1 else None, start + dt.timedelta(minutes=i))
            for i in range(200)]
    traffic = spark.createDataFrame(rows, "channel_id long, session_id string, user_pseudo_id string, "
                                          "transaction_id string, event_time timestamp_ntz")
    scored = classifiers.conversion_propensity_model(traffic).collect()
    assert {(r.channel_id, r.session_id) for r in scored} == {(r[0], r[1]) for r in rows}
    assert all(0 < r.conversion_probability < 1 for r in scored)


def test_bot_classifier_scores_after_observed_metrics(spark):
    _observe_something(spark)
    rows = [(t % 9 if c % 2 else 1, f"c{c}", None, f"10.0.{t % 9 if c % 2 else 1}.1",
             dt.datetime(2024, 1, 1) + dt.timedelta(minutes=t * (7 if c % 2 else 300)),
             "bot" if c % 2 else "person") for c in range(60) for t in range(20 if c % 2 else 4)]
    labelled = spark.createDataFrame(rows, "account_id long, cookie_id string, custom_9 string, "
                                           "client_ip_address string, impression_date_time timestamp_ntz, "
                                           "label string")
    scored, reviewed = classifiers.bot_cookie_classifier(labelled.drop("label"), labelled)
    assert {r.cookie_id: r.predicted_bot for r in scored.collect()} == {f"c{c}": c % 2 == 1 for c in range(60)}
    assert reviewed.count() == 60
